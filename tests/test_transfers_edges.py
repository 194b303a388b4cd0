"""Transfer building on blocks and receipts made up for the test."""

import datetime

from pyspark.sql import functions as F

from tokenlake import schemas
from tokenlake.functions.addresses import TRANSFER_SIGNATURE
from tokenlake.operators import registry as REG
from tokenlake.operators import transfers as T
from tokenlake.operators.storage import append_new_keys, read_stored
from tokenlake.workspace import run_folder

NOW = datetime.datetime(2025, 1, 1)
TOKEN = "0x" + "ab" * 20
TOKEN_CHECKSUM = "0x" + "AB" * 20


def _word(n: int) -> str:
    return "0x" + format(n, "064x")


def _registry(spark):
    tl = spark.createDataFrame(
        [
            (1, "0x" + "0" * 40, "Coin", "C", 18, "coin", True),
            (1, TOKEN, "Tok", "T", 8, "tok", False),
            (1, TOKEN_CHECKSUM, "Tok", "T", 8, "tok", False),  # same listing in another letter case
            (2, "0x" + "cd" * 20, "A", "A", 18, None, False),
            (2, "0x" + "CD" * 20, "B", "B", 18, None, False),  # conflicting listing
        ],
        schemas.TOKEN_LIST,
    )
    assets = spark.createDataFrame([("coin", "Coin", NOW)], schemas.ASSETS)
    return REG.token_registry(tl, assets)


def test_registry_collapses_and_refuses(spark):
    reg, refused = _registry(spark)
    got = {(r.chain_id, r.token_address): r.is_tracked for r in reg.collect()}
    assert got == {(1, "0x" + "0" * 40): True, (1, TOKEN): False}
    assert [(r.chain_id, r.token_address) for r in refused.collect()] == [(2, "0x" + "cd" * 20)]


def test_native_and_token_rows(spark):
    reg, _ = _registry(spark)
    blocks = spark.createDataFrame(
        [(1, 5, 1000, NOW, [("h1", "0xAA", None, "0x10"), ("h2", "0xbb", "0xCC", "0x0"), ("h3", "0xbb", "0xcc", "0x")])],
        schemas.CHAIN_BLOCKS,
    )
    txs = T.block_transactions(blocks)
    native = {r.tx_hash: r for r in T.native_transfers(txs, reg).collect()}
    assert list(native) == ["h1"] and native["h1"].to_address == "" and native["h1"].from_address == "0xaa"
    logs = [
        (TOKEN_CHECKSUM, [TRANSFER_SIGNATURE, _word(1), _word(2)], "0x8f0d180", "h1", 0, 0, 5),
        (TOKEN, [TRANSFER_SIGNATURE.upper().replace("0X", "0x"), _word(1), _word(2)], "0x0", "h1", 0, 1, 5),
        (TOKEN, [TRANSFER_SIGNATURE, _word(1), _word(2), _word(3)], "0x1", "h1", 0, 2, 5),
        (TOKEN, [], "0x1", "h1", 0, 3, 5),
        (TOKEN, ["0x8c5be1e5", _word(1), _word(2)], "0x1", "h1", 0, 4, 5),
        ("0x" + "ee" * 20, [TRANSFER_SIGNATURE, _word(1), _word(2)], "0x", "h1", 0, 5, 5),
        (TOKEN, [TRANSFER_SIGNATURE, _word(1), _word(2)], "0x1", "h9", 0, 6, 5),
    ]
    receipts = spark.createDataFrame(
        [(1, "h1", 5, 0, "0xaa", None, None, 1, 21000, logs[:6], NOW), (1, "h9", 5, 9, "0xaa", None, None, 1, 1, logs[6:], NOW)],
        schemas.TX_RECEIPTS,
    )
    tlogs = T.transfer_log_filter(T.receipt_logs(receipts))
    assert sorted(r.log_index for r in tlogs.collect()) == [0, 1, 5, 6]
    tok = {r.log_index: r for r in T.token_transfers(tlogs, txs).collect()}
    assert sorted(tok) == [0, 1]  # undecodable data and unknown transaction give no row
    assert tok[0].value == "0.00000000015" and tok[0].token_address == TOKEN and tok[0].ts == 1000
    assert tok[1].value == "0.0" and tok[0].from_address == "0x" + "0" * 39 + "1"
    rejects = {(r.source, r.log_index): r.reason for r in T.amount_rejects(txs, tlogs).collect()}
    assert rejects == {("tx", None): "empty", ("log", 5): "empty"}
    enriched = T.token_enrich(T.token_transfers(tlogs, txs), reg)
    assert {r.is_listed for r in enriched.collect()} == {True}


def test_keyed_append_is_null_safe_and_idempotent(spark):
    rows = spark.createDataFrame(
        [(1, "h", None, "t", 1, 0, "a", "b", "1", "1.0", None, None, datetime.date(2025, 1, 1))],
        "chain_id long, tx_hash string, log_index int, token_address string, block_number long, ts long, "
        "from_address string, to_address string, raw_amount string, value string, price_ts long, value_usd double, "
        "day date",
    ).withColumn("tx_index", F.lit(None).cast("int"))
    path = f"{run_folder(spark, 'test-append')}/t"
    for _ in range(3):
        append_new_keys(spark, rows, path, schemas.TRANSFER_KEY, schemas.TRANSFERS, ["chain_id", "day"])
    assert read_stored(spark, path, schemas.TRANSFERS).count() == 1
