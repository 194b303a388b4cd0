"""Edge cases of chart handling, series writes and cursors, on rows built here."""

from tokenlake import schemas
from tokenlake.operators import cursors as C
from tokenlake.operators import market as M
from tokenlake.operators.storage import append_new_keys, read_stored
from tokenlake.plans import cursors as PC
from tokenlake.workspace import run_folder


def _charts(spark, rows):
    return spark.createDataFrame(rows, schemas.MARKET_CHARTS)


def _ts(spark):
    import datetime

    return datetime.datetime(2025, 1, 1, 0, 0, 0)


def test_series_keys_round_half_up(spark):
    t = _ts(spark)
    charts = _charts(spark, [("ember", 0, 1, t, [[1717200000499.0, 1.0], [1717200000500.0, 2.0], [None, 3.0]], [], [])])
    got = [(r.pos, r.ts, r.series_id) for r in M.series_keys(charts).orderBy("pos").collect()]
    assert got == [(0, 1717200000, "ember_1717200000"), (1, 1717200001, "ember_1717200001")]


def test_chart_validate_reasons(spark):
    t = _ts(spark)
    p = [[1000.0, 1.0], [2000.0, 2.0]]
    rows = [
        ("a", 0, 1, t, None, p, p),
        ("b", 0, 1, t, p, None, p),
        ("c", 0, 1, t, p, p, None),
        ("d", 0, 1, t, [], p, p),
        ("e", 0, 1, t, p, p[:1], p),
        ("f", 0, 1, t, p, p, p[:1]),
        ("g", 0, 1, t, p, p + [[9000.0, 9.0]], p),
    ]
    got = {r.asset_id: (r.n_points, r.reject_reason) for r in M.chart_validate(_charts(spark, rows)).collect()}
    assert got == {
        "a": (None, "missing_prices"), "b": (2, "missing_market_caps"), "c": (2, "missing_total_volumes"),
        "d": (0, "empty_prices"), "e": (2, "short_market_caps"), "f": (2, "short_total_volumes"), "g": (2, None),
    }


def test_explode_ignores_longer_companions_and_refuses_null_values(spark):
    t = _ts(spark)
    charts = _charts(spark, [("g", 0, 1, t, [[1000.0, 1.0]], [[5000.0, None], [6000.0, 7.0]], [[1.0, 3.0]])])
    pts = M.chart_explode(charts).collect()
    assert len(pts) == 1 and pts[0].market_cap is None and pts[0].total_volume == 3.0
    rows = M.required_fields(M.series_split(M.chart_explode(charts))).collect()
    refused = {r.metric: r.reject_reason for r in rows if not r.accepted}
    assert refused == {"market_cap": "missing:value"}


def test_first_write_wins_and_rewrite_adds_nothing(spark):
    import datetime

    early, late = datetime.datetime(2025, 1, 1), datetime.datetime(2025, 2, 1)
    charts = _charts(
        spark,
        [
            ("a", 0, 10, late, [[1000.0, 5.0]], [[1000.0, 1.0]], [[1000.0, 1.0]]),
            ("a", 0, 10, early, [[1000.0, 4.0], [1400.0, 6.0]], [[1.0, 1.0], [1.0, 1.0]], [[1.0, 1.0], [1.0, 1.0]]),
        ],
    )
    cands = M.series_candidates(charts)
    first = M.insert_once(cands)
    prices = {r.ts: r.value for r in first.filter("metric = 'price'").collect()}
    assert prices == {1: 4.0}  # earliest fetch, then the lower position within the second
    path = f"{run_folder(spark, 'test-series')}/series"
    append_new_keys(spark, first, path, schemas.SERIES_KEY, schemas.MARKET_SERIES, ["day"])
    again = M.insert_once(cands, read_stored(spark, path, schemas.MARKET_SERIES))
    assert again.count() == 0


def _log(spark, rows):
    import datetime

    t = datetime.datetime(2025, 1, 1)
    return spark.createDataFrame([(k, key, p, v, t) for k, key, p, v in rows], schemas.SYNC_CURSORS)


def test_seed_keeps_existing_and_upsert_takes_last(spark):
    log = _log(spark, [("time", "a", 500, 1)])
    defaults = spark.createDataFrame([("time", "a", 100), ("time", "b", 100)], "kind string, key string, position long")
    state, appended = C.cursor_seed(log, defaults)
    assert {(r.key, r.position, r.seeded) for r in state.collect()} == {("a", 500, False), ("b", 100, True)}
    assert [(r.key, r.version) for r in appended.collect()] == [("b", 2)]
    up = PC.cursor_upsert(spark, log, _log(spark, [("time", "a", 100, 7), ("time", "a", 100, 7)]))
    assert [(r.key, r.position) for r in up.collect()] == [("a", 100)]


def test_backfill_range_counts(spark):
    day = 86400
    now = 1746576000
    gaps = {"m5s": -5, "d5": 5 * day, "d5s": 5 * day + 1, "d60": 60 * day, "d65": 65 * day, "d65s": 65 * day + 1,
            "d120": 120 * day, "zero": None}
    log = _log(spark, [("time", k, (now - g) if g is not None else 0, 1) for k, g in gaps.items()])
    assets = spark.createDataFrame([(k,) for k in gaps], "asset_id string")
    got = {}
    for r in C.backfill_ranges(log, assets, now).collect():
        got.setdefault(r.asset_id, []).append((r.seq, r.range_from, r.range_to))
    counts = {k: len(got.get(k, [])) for k in gaps}
    assert counts == {"m5s": 0, "d5": 0, "d5s": 1, "d60": 1, "d65": 1, "d65s": 2, "d120": 2, "zero": 0}
    ranges = sorted(got["d120"])
    assert ranges[0][2] == ranges[1][1] and ranges[1][2] == now


def test_pending_blocks_and_cursor_advance(spark):
    import datetime

    t = datetime.datetime(2025, 1, 1)
    cursors = spark.createDataFrame(
        [(1, 10, 100, 1), (2, 20, 100, 1), (3, 30, 3, 1)], "chain_id long, cursor long, batch_size int, seconds_per_block int"
    )
    heads = spark.createDataFrame([(1, t, 10), (2, t, 19), (3, t, 1000), (3, datetime.datetime(2024, 1, 1), 5)],
                                  schemas.CHAIN_HEADS)
    windows = C.crawl_windows(cursors, heads)
    pending = sorted((r.chain_id, r.block_number) for r in C.pending_blocks(windows).collect())
    assert pending == [(1, 10), (3, 30), (3, 31), (3, 32)]
    complete = spark.createDataFrame([(1, 10), (3, 30), (3, 31), (3, 33)], "chain_id long, block_number long")
    adv = {r.chain_id: (r.new_position, r.blocks_done) for r in C.cursor_advance(cursors, windows, complete).collect()}
    assert adv == {1: (11, 1), 2: (20, 0), 3: (32, 2)}
