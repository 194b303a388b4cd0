"""DuckDB SQL stating what the transfer, market, cursor and message queries return.

Each constant is a complete query over the landed tables registered as views
under their own names (chain_blocks, tx_receipts, token_list, assets,
market_charts, ...). They are written independently of the Spark plans, with
DuckDB's own tools (ASOF JOIN, QUALIFY, list lambdas), so the tests can
compare the two. Exact uint256 decoding folds hex digits into base-10**9
limbs with nested ``list_reduce``; values of at most 32 digits use UHUGEINT.
"""

# Lower-case hex digits without leading zeros -> exact decimal text.
_LIMBS = (
    "list_reduce(list_transform(string_split({h}, ''),"
    " lambda c: (CASE WHEN c BETWEEN '0' AND '9' THEN ascii(c) - 48 ELSE ascii(c) - 87 END)::BIGINT),"
    " lambda acc, d: list_reduce(range(9), lambda st, j: {{'o': list_append(st.o, (acc[j + 1] * 16 + st.c) % 1000000000),"
    " 'c': (acc[j + 1] * 16 + st.c) // 1000000000}}, {{'o': []::BIGINT[], 'c': d}}).o,"
    " [0, 0, 0, 0, 0, 0, 0, 0, 0]::BIGINT[])"
)


def _hexdec(x: str) -> str:
    h = f"ltrim(lower(substr({x}, 3)), '0')"
    limbs = _LIMBS.format(h=h)
    big = f"ltrim(array_to_string(list_transform(list_reverse({limbs}), lambda v: lpad(v::VARCHAR, 9, '0')), ''), '0')"
    return (
        f"(CASE WHEN NOT coalesce(regexp_full_match({x}, '0x[0-9a-fA-F]{{1,64}}'), false) THEN NULL"
        f" WHEN {h} = '' THEN '0'"
        f" WHEN length({h}) <= 32 THEN ('0x' || {h})::UHUGEINT::VARCHAR"
        f" ELSE {big} END)"
    )


def _scale18(r: str) -> str:
    p = f"lpad({r}, greatest(length({r}), 19)::INTEGER, '0')"
    frac = f"rtrim(substr({p}, length({p}) - 17, 18), '0')"
    return (
        f"(CASE WHEN {r} IS NULL THEN NULL ELSE substr({p}, 1, length({p}) - 18) || '.' ||"
        f" (CASE WHEN {frac} = '' THEN '0' ELSE {frac} END) END)"
    )


REGISTRY_CTE = """
registry AS (
  SELECT chain_id, lower(token_address) AS token_address, any_value(name) AS name, any_value(symbol) AS symbol,
         any_value(decimals) AS decimals, any_value(asset_id) AS asset_id, any_value(is_native) AS is_native
  FROM token_list
  GROUP BY chain_id, lower(token_address)
  HAVING count(DISTINCT {'n': name, 's': symbol, 'd': decimals, 'a': asset_id, 'i': is_native}) = 1
)"""

TXS_CTE = """
blocks AS (
  SELECT * FROM chain_blocks
  QUALIFY row_number() OVER (PARTITION BY chain_id, block_number ORDER BY fetched_at DESC) = 1
),
txs AS (
  SELECT chain_id, block_number, ts, tx_index::INTEGER AS tx_index, tx.tx_hash AS tx_hash,
         tx.from_address AS from_address, tx.to_address AS to_address, tx.value_hex AS value_hex
  FROM (SELECT chain_id, block_number, ts, unnest(transactions) AS tx,
               unnest(range(len(transactions))) AS tx_index FROM blocks)
)"""

LOGS_CTE = """
receipts AS (
  SELECT * FROM tx_receipts
  QUALIFY row_number() OVER (PARTITION BY chain_id, tx_hash ORDER BY fetched_at DESC) = 1
),
logs AS (
  SELECT chain_id, status, l.tx_hash AS tx_hash, l.log_index AS log_index, l.tx_index AS tx_index,
         l.block_number AS block_number, l.address AS address, l.topics AS topics, l.data AS data
  FROM (SELECT chain_id, status, unnest(logs) AS l FROM receipts)
),
transfer_logs AS (
  SELECT * FROM logs
  WHERE len(topics) = 3 AND lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
)"""

TRANSFERS_CTE = f"""
native AS (
  SELECT t.chain_id, t.tx_hash, NULL::INTEGER AS tx_index, NULL::INTEGER AS log_index,
         '0x0000000000000000000000000000000000000000' AS token_address, t.block_number, t.ts,
         lower(t.from_address) AS from_address, coalesce(lower(t.to_address), '') AS to_address,
         {_hexdec('t.value_hex')} AS raw_amount, r.asset_id, r.decimals, true AS is_native_row
  FROM txs t JOIN registry r ON r.chain_id = t.chain_id AND r.is_native
),
native_ok AS (
  SELECT * EXCLUDE (raw_amount), raw_amount, {_scale18('raw_amount')} AS value FROM native
  WHERE raw_amount IS NOT NULL AND raw_amount <> '0'
),
token AS (
  SELECT l.chain_id, l.tx_hash, l.tx_index, l.log_index, lower(l.address) AS token_address, l.block_number, x.ts,
         '0x' || lower(right(l.topics[2], 40)) AS from_address, '0x' || lower(right(l.topics[3], 40)) AS to_address,
         {_hexdec('l.data')} AS raw_amount
  FROM transfer_logs l JOIN txs x ON x.chain_id = l.chain_id AND x.tx_hash = l.tx_hash
),
token_ok AS (
  SELECT t.*, {_scale18('t.raw_amount')} AS value, r.asset_id, r.decimals, false AS is_native_row
  FROM token t LEFT JOIN registry r
    ON r.chain_id = t.chain_id AND r.token_address = t.token_address AND NOT r.is_native
  WHERE t.raw_amount IS NOT NULL
),
all_rows AS (
  SELECT chain_id, tx_hash, tx_index, log_index, token_address, block_number, ts, from_address, to_address,
         raw_amount, value, asset_id, decimals, is_native_row FROM native_ok
  UNION ALL
  SELECT chain_id, tx_hash, tx_index, log_index, token_address, block_number, ts, from_address, to_address,
         raw_amount, value, asset_id, decimals, is_native_row FROM token_ok
)"""

SERIES_CTE = """
accepted AS (
  SELECT * FROM market_charts
  WHERE prices IS NOT NULL AND market_caps IS NOT NULL AND total_volumes IS NOT NULL AND len(prices) > 0
    AND len(market_caps) >= len(prices) AND len(total_volumes) >= len(prices)
),
points AS (
  SELECT asset_id, range_from, range_to, fetched_at, i - 1 AS pos, prices[i][1]::BIGINT AS ms,
         prices[i][2] AS price, market_caps[i][2] AS market_cap, total_volumes[i][2] AS total_volume
  FROM (SELECT *, unnest(range(1, len(prices) + 1)) AS i FROM accepted)
),
split AS (
  SELECT 'price' AS metric, asset_id, range_from, fetched_at, pos, (ms + 500) // 1000 AS ts, price AS value FROM points
  UNION ALL
  SELECT 'market_cap', asset_id, range_from, fetched_at, pos, (ms + 500) // 1000, market_cap FROM points
  UNION ALL
  SELECT 'total_volume', asset_id, range_from, fetched_at, pos, (ms + 500) // 1000, total_volume FROM points
),
candidates AS (
  SELECT * FROM split
  WHERE asset_id IS NOT NULL AND trim(asset_id) <> '' AND ts IS NOT NULL AND value IS NOT NULL
),
series AS (
  SELECT metric, asset_id, ts, asset_id || '_' || ts AS series_id, value, (DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS day
  FROM candidates
  QUALIFY row_number() OVER (PARTITION BY metric, asset_id, ts ORDER BY fetched_at, range_from, pos) = 1
),
prices AS (SELECT asset_id, ts AS price_ts, value AS price FROM series WHERE metric = 'price')"""

VALUED_CTE = """
priced AS (
  SELECT a.*, p.price_ts, p.price FROM all_rows a ASOF LEFT JOIN prices p
    ON a.asset_id = p.asset_id AND a.ts >= p.price_ts
),
valued AS (
  SELECT *,
    CASE WHEN asset_id IS NULL THEN NULL
         WHEN is_native_row THEN value::DOUBLE * coalesce(price, 0.0)
         ELSE value::DOUBLE * pow(10, 18 - decimals) * coalesce(price, 0.0) END AS value_usd,
    (DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS day
  FROM priced
)"""

_ALL = "WITH " + ",".join([REGISTRY_CTE, TXS_CTE, LOGS_CTE, TRANSFERS_CTE, SERIES_CTE, VALUED_CTE])

VALUED_TRANSFERS_SQL = (
    _ALL
    + """
SELECT chain_id, tx_hash, tx_index, log_index, token_address, block_number, ts, from_address, to_address,
       raw_amount, value, price_ts, value_usd, day FROM valued"""
)

SERIES_SQL = "WITH " + SERIES_CTE + "\nSELECT metric, asset_id, ts, series_id, value, day FROM series"

PRICE_ASOF_SQL = (
    _ALL
    + """
SELECT chain_id, tx_hash, log_index, asset_id, ts, price_ts, coalesce(price, 0.0) AS price
FROM priced WHERE asset_id IS NOT NULL"""
)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_TRANSFER_BASE = _with(REGISTRY_CTE, TXS_CTE, LOGS_CTE, TRANSFERS_CTE)
_MARKET_BASE = _with(SERIES_CTE)

BLOCK_TRANSACTIONS_SQL = _with(TXS_CTE) + "\nSELECT * FROM txs"

DECODE_AMOUNTS_SQL = (
    _with(TXS_CTE)
    + f"""
SELECT chain_id, tx_hash, value_hex, raw IS NOT NULL AS valid, raw AS raw_amount, {_scale18('raw')} AS value
FROM (SELECT *, {_hexdec('value_hex')} AS raw FROM txs)"""
)

NATIVE_TRANSFERS_SQL = (
    _TRANSFER_BASE
    + """
SELECT chain_id, tx_hash, tx_index, log_index, token_address, block_number, ts, from_address, to_address,
       raw_amount, value FROM native_ok"""
)

RECEIPT_LOGS_SQL = (
    _with(LOGS_CTE)
    + "\nSELECT chain_id, tx_hash, log_index, tx_index, block_number, status, address, topics, data FROM logs"
)

TRANSFER_LOG_FILTER_SQL = (
    _with(LOGS_CTE)
    + "\nSELECT chain_id, tx_hash, log_index, tx_index, block_number, status, address, topics, data FROM transfer_logs"
)

DECODE_ADDRESSES_SQL = (
    _with(LOGS_CTE)
    + """
SELECT chain_id, tx_hash, log_index, lower(address) AS token_address,
       '0x' || lower(right(topics[2], 40)) AS from_address, '0x' || lower(right(topics[3], 40)) AS to_address
FROM transfer_logs"""
)

TOKEN_TRANSFERS_SQL = (
    _TRANSFER_BASE
    + """
SELECT chain_id, tx_hash, tx_index, log_index, token_address, block_number, ts, from_address, to_address,
       raw_amount, value FROM token_ok"""
)

ALL_TRANSFERS_SQL = (
    _TRANSFER_BASE
    + """
SELECT chain_id, tx_hash, tx_index, log_index, token_address, block_number, ts, from_address, to_address,
       raw_amount, value FROM all_rows"""
)

TOKEN_ALLOWLIST_SQL = (
    _TRANSFER_BASE
    + """
SELECT chain_id, tx_hash, tx_index, log_index, token_address, block_number, ts, from_address, to_address,
       raw_amount, value FROM token_ok t
WHERE EXISTS (SELECT 1 FROM registry r WHERE r.chain_id = t.chain_id AND r.token_address = t.token_address
              AND NOT r.is_native)"""
)

TOKEN_ENRICH_SQL = (
    _TRANSFER_BASE
    + """
SELECT t.chain_id, t.tx_hash, t.log_index, t.token_address, r.chain_id IS NOT NULL AS is_listed, r.decimals, r.asset_id
FROM token_ok t LEFT JOIN registry r
  ON r.chain_id = t.chain_id AND r.token_address = t.token_address AND NOT r.is_native"""
)

NATIVE_ENRICH_SQL = (
    _with(REGISTRY_CTE, TXS_CTE)
    + """
SELECT t.chain_id, t.tx_hash, r.decimals, r.asset_id FROM txs t JOIN registry r ON r.chain_id = t.chain_id AND r.is_native"""
)

TOKEN_REGISTRY_SQL = (
    _with(REGISTRY_CTE)
    + """
SELECT r.chain_id, r.token_address, r.name, r.symbol, r.decimals, r.asset_id, r.is_native,
       r.asset_id IN (SELECT asset_id FROM assets) IS TRUE AS is_tracked
FROM registry r"""
)

TX_RECEIPT_JOIN_SQL = (
    _with(TXS_CTE, LOGS_CTE)
    + """
SELECT t.chain_id, t.tx_hash, t.block_number, t.ts, t.tx_index, r.tx_hash IS NOT NULL AS has_receipt, r.status,
       len(r.logs)::INTEGER AS n_logs
FROM txs t LEFT JOIN receipts r ON r.chain_id = t.chain_id AND r.tx_hash = t.tx_hash"""
)

INCOMPLETE_BLOCKS_SQL = (
    _with(TXS_CTE, LOGS_CTE)
    + """
SELECT t.chain_id, t.block_number, count(*)::INTEGER AS n_txs, count(*) FILTER (WHERE r.tx_hash IS NULL)::INTEGER AS n_missing
FROM txs t LEFT JOIN receipts r ON r.chain_id = t.chain_id AND r.tx_hash = t.tx_hash
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE r.tx_hash IS NULL) > 0"""
)

_REASON = """CASE WHEN {x} IS NULL OR {x} = '' OR {x} = '0x' THEN 'empty'
     WHEN NOT starts_with({x}, '0x') OR NOT regexp_full_match(substr({x}, 3), '[0-9a-fA-F]*') THEN 'not_hex'
     WHEN length({x}) > 66 THEN 'too_long' END"""

AMOUNT_REJECTS_SQL = (
    _with(TXS_CTE, LOGS_CTE)
    + f"""
SELECT * FROM (
  SELECT 'tx' AS source, chain_id, tx_hash, NULL::INTEGER AS log_index, value_hex AS raw,
         {_REASON.format(x='value_hex')} AS reason FROM txs
  UNION ALL
  SELECT 'log', chain_id, tx_hash, log_index, data, {_REASON.format(x='data')} FROM transfer_logs
) WHERE reason IS NOT NULL"""
)

_VALUED_BASE = _ALL

NATIVE_USD_SQL = _VALUED_BASE + "\nSELECT chain_id, tx_hash, value, coalesce(price, 0.0) AS price, value_usd FROM valued WHERE is_native_row"

TOKEN_USD_SQL = (
    _VALUED_BASE
    + """
SELECT chain_id, tx_hash, log_index, value, decimals, coalesce(price, 0.0) AS price, value_usd
FROM valued WHERE NOT is_native_row AND asset_id IS NOT NULL"""
)

REVERTED_NATIVE_TRANSFERS_SQL = (
    _VALUED_BASE
    + """
SELECT v.chain_id, v.tx_hash, v.block_number, v.value, v.value_usd FROM valued v
JOIN receipts r ON r.chain_id = v.chain_id AND r.tx_hash = v.tx_hash AND r.status = 0
WHERE v.is_native_row"""
)

STALE_PRICE_TRANSFERS_SQL = (
    _VALUED_BASE
    + """
SELECT chain_id, tx_hash, log_index, asset_id, ts, price_ts, ts - price_ts AS age_seconds FROM valued
WHERE asset_id IS NOT NULL AND (price_ts IS NULL OR ts - price_ts > 86400)"""
)

TOP_TRANSFERS_USD_SQL = (
    _VALUED_BASE
    + """
SELECT day, rnk::INTEGER AS rank, chain_id, tx_hash, log_index, token_address, value_usd FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY value_usd DESC, chain_id, tx_hash, log_index NULLS FIRST) AS rnk
  FROM valued WHERE value_usd IS NOT NULL) WHERE rnk <= 10"""
)

UNLISTED_TOKEN_ACTIVITY_SQL = (
    _TRANSFER_BASE
    + """
SELECT chain_id, token_address, count(*) AS n_transfers, count(DISTINCT from_address) AS n_senders,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM token_ok WHERE decimals IS NULL AND NOT EXISTS (
  SELECT 1 FROM registry r WHERE r.chain_id = token_ok.chain_id AND r.token_address = token_ok.token_address AND NOT r.is_native)
GROUP BY 1, 2"""
)

TRANSFER_REQUIRED_FIELDS_SQL = (
    _VALUED_BASE
    + """
SELECT chain_id, tx_hash, log_index, reason IS NULL AS accepted, reason AS reject_reason FROM (
  SELECT *, CASE WHEN len(m) > 0 THEN 'missing:' || array_to_string(m, ',') END AS reason FROM (
    SELECT *, list_filter([
      CASE WHEN tx_hash IS NULL OR trim(tx_hash) = '' THEN 'tx_hash' END,
      CASE WHEN chain_id IS NULL THEN 'chain_id' END,
      CASE WHEN token_address IS NULL OR trim(token_address) = '' THEN 'token_address' END,
      CASE WHEN block_number IS NULL THEN 'block_number' END,
      CASE WHEN ts IS NULL THEN 'ts' END,
      CASE WHEN from_address IS NULL OR trim(from_address) = '' THEN 'from_address' END,
      CASE WHEN to_address IS NULL THEN 'to_address' END,
      CASE WHEN value IS NULL OR trim(value) = '' THEN 'value' END], lambda s: s IS NOT NULL) AS m
    FROM valued))"""
)


def _limb_split(raw: str, sign: str) -> str:
    return ", ".join(
        f"sum(substr(lpad({raw}, 78, '0'), {78 - 6 * (i + 1) + 1}, 6)::BIGINT * ({sign}))::HUGEINT AS l{i}"
        for i in range(13)
    )


def _limb_text(arr: str) -> str:
    norm = (
        f"list_reduce({arr}, lambda st, x: {{'o': list_append(st.o, ((x + st.c) % 1000000 + 1000000) % 1000000),"
        f" 'c': (x + st.c - ((x + st.c) % 1000000 + 1000000) % 1000000) // 1000000}},"
        f" {{'o': []::HUGEINT[], 'c': 0::HUGEINT}})"
    )
    return norm


def _signed_text(cols: list[str]) -> str:
    pos = _limb_text("[" + ", ".join(cols) + "]")
    neg = _limb_text("[" + ", ".join("-" + c for c in cols) + "]")

    def txt(n):
        digits = f"array_to_string(list_transform(list_reverse({n}.o), lambda v: lpad(v::VARCHAR, 6, '0')), '')"
        t = f"ltrim({n}.c::VARCHAR || {digits}, '0')"
        return f"(CASE WHEN {t} = '' THEN '0' ELSE {t} END)"

    return f"(CASE WHEN {pos}.c < 0 THEN '-' || {txt(neg)} ELSE {txt(pos)} END)"


_LIMB_COLS = [f"l{i}" for i in range(13)]

DAILY_TOKEN_VOLUME_SQL = (
    _VALUED_BASE
    + f"""
SELECT chain_id, token_address, day, n_transfers, n_priced, usd_volume, {_signed_text(_LIMB_COLS)} AS raw_total FROM (
  SELECT chain_id, token_address, day, count(*) AS n_transfers, count(price_ts) AS n_priced, sum(value_usd) AS usd_volume,
         {_limb_split('raw_amount', '1')}
  FROM valued GROUP BY 1, 2, 3)"""
)

ADDRESS_NET_FLOWS_SQL = (
    _VALUED_BASE
    + f"""
SELECT chain_id, token_address, address, {_signed_text(_LIMB_COLS)} AS net_raw, n_in, n_out FROM (
  SELECT chain_id, token_address, address, count(*) FILTER (WHERE sgn = 1) AS n_in,
         count(*) FILTER (WHERE sgn = -1) AS n_out, {_limb_split('raw_amount', 'sgn')}
  FROM (SELECT chain_id, token_address, to_address AS address, 1 AS sgn, raw_amount FROM valued WHERE to_address <> ''
        UNION ALL
        SELECT chain_id, token_address, from_address, -1, raw_amount FROM valued)
  GROUP BY 1, 2, 3)"""
)

SERIES_KEYS_SQL = """
SELECT asset_id, range_from, range_to, fetched_at, (i - 1)::INTEGER AS pos, ms, (ms + 500) // 1000 AS ts,
       asset_id || '_' || ((ms + 500) // 1000) AS series_id
FROM (SELECT *, prices[i][1]::BIGINT AS ms FROM (SELECT *, unnest(range(1, len(prices) + 1)) AS i FROM market_charts
      WHERE prices IS NOT NULL))
WHERE ms IS NOT NULL"""

CHART_VALIDATE_SQL = """
SELECT asset_id, range_from, range_to, fetched_at, len(prices)::INTEGER AS n_points,
  CASE WHEN prices IS NULL THEN 'missing_prices' WHEN market_caps IS NULL THEN 'missing_market_caps'
       WHEN total_volumes IS NULL THEN 'missing_total_volumes' WHEN len(prices) = 0 THEN 'empty_prices'
       WHEN len(market_caps) < len(prices) THEN 'short_market_caps'
       WHEN len(total_volumes) < len(prices) THEN 'short_total_volumes' END AS reject_reason
FROM market_charts"""

CHART_EXPLODE_SQL = (
    _MARKET_BASE
    + "\nSELECT asset_id, range_from, range_to, fetched_at, pos::INTEGER AS pos, ms, price, market_cap, total_volume FROM points"
)

PRICE_AT_SQL = (
    _MARKET_BASE
    + """
SELECT a.asset_id, coalesce(p.price, 0.0) AS price, p.price_ts FROM assets a LEFT JOIN (
  SELECT asset_id, arg_max(price, price_ts) AS price, max(price_ts) AS price_ts FROM prices
  WHERE price_ts <= 1743465600 GROUP BY 1) p ON p.asset_id = a.asset_id"""
)

MARKET_SNAPSHOT_SQL = (
    _MARKET_BASE
    + """
SELECT a.asset_id,
  arg_max(s.value, s.ts) FILTER (WHERE s.metric = 'price') AS price, max(s.ts) FILTER (WHERE s.metric = 'price') AS price_ts,
  arg_max(s.value, s.ts) FILTER (WHERE s.metric = 'market_cap') AS market_cap,
  max(s.ts) FILTER (WHERE s.metric = 'market_cap') AS market_cap_ts,
  arg_max(s.value, s.ts) FILTER (WHERE s.metric = 'total_volume') AS total_volume,
  max(s.ts) FILTER (WHERE s.metric = 'total_volume') AS total_volume_ts
FROM assets a LEFT JOIN (SELECT * FROM series WHERE ts <= 1743465600) s ON s.asset_id = a.asset_id
GROUP BY a.asset_id"""
)

DAILY_OHLC_SQL = (
    _MARKET_BASE
    + """
SELECT asset_id, (DATE '1970-01-01' + CAST(floor(price_ts / 86400) AS INTEGER)) AS day, arg_min(price, price_ts) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, price_ts) AS close, count(*) AS n_points
FROM prices GROUP BY 1, 2"""
)

SERIES_GAPS_SQL = (
    _MARKET_BASE
    + """
SELECT asset_id, price_ts AS gap_from, nxt AS gap_to, nxt - price_ts AS gap_seconds FROM (
  SELECT asset_id, price_ts, lead(price_ts) OVER (PARTITION BY asset_id ORDER BY price_ts) AS nxt FROM prices)
WHERE nxt - price_ts > 21600"""
)

SERIES_CONFLICTS_SQL = (
    _MARKET_BASE
    + """
SELECT metric, asset_id, ts, count(*) AS n_candidates, count(DISTINCT value) AS n_values, min(value) AS min_value,
       max(value) AS max_value, arg_min(value, (fetched_at, range_from, pos)) AS kept_value
FROM candidates GROUP BY 1, 2, 3 HAVING count(DISTINCT value) >= 2"""
)

_CURRENT = """
current AS (SELECT kind, key, arg_max(position, version) AS position FROM sync_cursors GROUP BY 1, 2)"""

CURSOR_LOOKUP_SQL = (
    _with(_CURRENT)
    + """
SELECT k.kind, k.key, c.position,
  CASE WHEN c.position IS NULL THEN 'missing' WHEN k.kind = 'time' AND c.position = 0 THEN 'zero' END AS reject_reason
FROM (SELECT 'time' AS kind, asset_id AS key FROM assets UNION ALL SELECT 'block', chain_id::VARCHAR FROM networks) k
LEFT JOIN current c ON c.kind = k.kind AND c.key = k.key"""
)

_CHAIN = """
cur AS (
  SELECT n.chain_id, coalesce(c.position, n.init_block) AS cursor, n.batch_size, n.seconds_per_block
  FROM networks n LEFT JOIN current c ON c.kind = 'block' AND c.key = n.chain_id::VARCHAR
),
head AS (
  SELECT chain_id, arg_max(head_block, observed_at) AS head, max(observed_at) AS head_observed_at
  FROM chain_heads WHERE head_block IS NOT NULL GROUP BY 1
)"""

PENDING_BLOCKS_SQL = (
    _with(_CURRENT, _CHAIN)
    + """
SELECT c.chain_id, unnest(range(c.cursor, least(h.head, c.cursor + c.batch_size - 1) + 1)) AS block_number
FROM cur c JOIN head h ON h.chain_id = c.chain_id WHERE c.cursor <= h.head"""
)

CHAIN_LAG_SQL = (
    _with(_CURRENT, _CHAIN)
    + """
SELECT c.chain_id, h.head, h.head_observed_at, c.cursor,
       CASE WHEN h.head IS NULL THEN NULL ELSE greatest(h.head - c.cursor + 1, 0) END AS blocks_behind,
       CASE WHEN h.head IS NULL THEN NULL ELSE greatest(h.head - c.cursor + 1, 0) * c.seconds_per_block END AS seconds_behind
FROM cur c LEFT JOIN head h ON h.chain_id = c.chain_id"""
)

BLOCK_GAPS_SQL = """
SELECT chain_id, block_number + 1 AS gap_from, nxt - 1 AS gap_to, nxt - block_number - 1 AS n_missing FROM (
  SELECT chain_id, block_number, lead(block_number) OVER (PARTITION BY chain_id ORDER BY block_number) AS nxt
  FROM (SELECT DISTINCT chain_id, block_number FROM chain_blocks))
WHERE nxt - block_number > 1"""

BACKFILL_RANGES_SQL = (
    "WITH RECURSIVE" + _CURRENT
    + """,
start AS (
  SELECT a.asset_id, coalesce(c.position, 1735689600) AS cur FROM assets a
  LEFT JOIN current c ON c.kind = 'time' AND c.key = a.asset_id
),
walk AS (
  SELECT asset_id, 0 AS seq, cur AS range_from FROM start WHERE cur <> 0
  UNION ALL
  SELECT asset_id, seq + 1, range_from + 5184000 FROM walk WHERE 1746576000 - range_from > 5184000
)
SELECT asset_id, seq::INTEGER AS seq, range_from,
       CASE WHEN 1746576000 - range_from > 5184000 THEN range_from + 5184000 ELSE 1746576000 END AS range_to
FROM walk WHERE 1746576000 - range_from > 5184000 OR 1746576000 - range_from > 432000"""
)

TOPIC_ROUTE_SQL = """
SELECT topic, "partition", "offset",
  CASE WHEN topic = 'token' THEN 'token' WHEN topic = 'tx' THEN 'tx' ELSE 'unknown' END AS route,
  CASE WHEN value IS NULL OR octet_length(value) = 0 THEN '{}' ELSE decode(value) END AS payload
FROM topic_messages"""

MESSAGE_COUNT_SQL = "SELECT 'token' AS topic, count(*) AS n_messages FROM topic_messages WHERE topic = 'token'"

TOPIC_BATCH_SCAN_SQL = "SELECT * FROM topic_messages WHERE topic IN ('token', 'tx')"
