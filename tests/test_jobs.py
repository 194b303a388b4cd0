"""Jobs that keep tables from run to run: price sync, block crawl, transfer stream, topic archive, on rows made up here."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tokenlake import schemas
from tokenlake.functions.addresses import TRANSFER_SIGNATURE, ZERO_ADDRESS
from tokenlake.operators import cursors as C
from tokenlake.operators import ledger as LG
from tokenlake.operators.cursor_log import CursorLog
from tokenlake.operators.storage import read_stored
from tokenlake.plans import cursors as PC
from tokenlake.plans import jobs as J
from tokenlake.plans.context import VALUED_COLUMNS, Landed
from tokenlake.streaming import ledger as SL
from tokenlake.workspace import run_folder

T0 = datetime.datetime(2025, 5, 1)
DAY = 86400
TOKEN = "0x" + "ab" * 20


def land(spark, folder, **tables):
    """Add rows to the landed tables of ``folder``, one new file for each table named."""
    for name, rows in tables.items():
        frame = spark.createDataFrame(rows, schemas.LANDED[name]).coalesce(1)
        frame.write.mode("append").parquet(f"{folder}/{name}.parquet")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# ------------------------------------------------------------------ prices


def chart(asset, start, end, *points):
    pairs = [[float(ts * 1000), value] for ts, value in points]
    return asset, start, end, T0, pairs, pairs, pairs


@pytest.fixture
def priced(spark):
    """Asset a is answered for its first 60 days only, zero has a cursor at 0, done needs nothing."""
    folder = run_folder(spark, "test-prices")
    start = C.TIME_SEED
    land(
        spark, folder, networks=[], assets=[(a, a, T0) for a in ("a", "zero", "done")],
        sync_cursors=[("time", "zero", 0, 1, T0), ("time", "done", J.SYNC_NOW, 2, T0)],
        market_charts=[
            chart("a", start, start + 60 * DAY, (start + 5, 1.0), (start + 9, 2.0), (start + 9, 3.0)),
            chart("a", start + 60 * DAY, start + 120 * DAY),
        ],
    )
    return folder


def stored(spark, folder):
    return {
        name: rows(read_stored(spark, f"{folder}/{name}", schema))
        for name, schema in (
            ("market_series", schemas.MARKET_SERIES), ("quarantine", schemas.SERIES_QUARANTINE), ("report", schemas.SYNC_REPORT)
        )
    }


def test_price_sync_stores_quarantines_and_reports(spark, priced):
    folder, start = run_folder(spark, "test-sync"), C.TIME_SEED
    J.price_sync_run(spark, Landed(spark, priced), folder)
    found = stored(spark, folder)
    assert [r[2:5:2] for r in found["market_series"] if r[0] == "price"] == [(start + 5, 1.0), (start + 9, 2.0)]
    assert [(r[0], r[2], r[7]) for r in found["quarantine"]] == [("response", start + 60 * DAY, "empty_prices")]
    second = start + 60 * DAY
    assert found["report"] == [
        (1, "a", "unanswered_range", second, second + 60 * DAY, 1, second), (1, "zero", "zero_cursor", None, None, None, 0)
    ]
    J.price_sync_run(spark, Landed(spark, priced), folder)
    assert stored(spark, folder) == found  # the same run again adds nothing

    land(spark, priced, market_charts=[chart("a", second, second + 60 * DAY, (second, 4.0))])
    J.price_sync_run(spark, Landed(spark, priced), folder, run=2)
    later = stored(spark, folder)
    assert len(later["market_series"]) == len(found["market_series"]) + 3
    assert (2, "a", "unanswered_range", second + 60 * DAY, J.SYNC_NOW, 0, second + 60 * DAY) in later["report"]


def test_price_sync_resumes_after_a_stop_before_the_cursors(spark, priced, monkeypatch):
    whole, stopped = run_folder(spark, "test-sync"), run_folder(spark, "test-sync")
    J.price_sync_run(spark, Landed(spark, priced), whole)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(J.C, "versioned", stop)
        with pytest.raises(InterruptedError):
            J.price_sync_run(spark, Landed(spark, priced), stopped, seed_missing=False)
    J.price_sync_run(spark, Landed(spark, priced), stopped, run=2)
    assert stored(spark, stopped)["market_series"] == stored(spark, whole)["market_series"]


def test_unseeded_sync_reports_missing_cursors(spark, priced):
    folder = run_folder(spark, "test-sync")
    J.price_sync_run(spark, Landed(spark, priced), folder, seed_missing=False)
    found = stored(spark, folder)
    assert found["market_series"] == []
    assert [r[1:3] for r in found["report"]] == [("a", "missing_cursor"), ("zero", "zero_cursor")]


# ------------------------------------------------------------------ blocks


def tx(number, value="0x5"):
    return f"0xt{number}", "0xA", None if number == 12 else "0xB", value


def block(number, *txs, at=T0):
    return 1, number, 1_746_000_000 + number, at, list(txs)


def receipt(number, block_number=None):
    """A receipt with one token transfer; a transaction mined again carries another block number."""
    topics = [TRANSFER_SIGNATURE, "0x" + "0" * 24 + "c" * 40, "0x" + "0" * 24 + "d" * 40]
    at = block_number or number
    logs = [(TOKEN, topics, "0x7", f"0xt{number}", 0, number, at)]
    return 1, f"0xt{number}", at, 0, "0xA", "0xB", None, 1, 21000, logs, T0


@pytest.fixture
def chain(spark):
    """Blocks 10 to 14, where 13 still lacks its receipt, 14 is empty and the receipt of 11 names another block."""
    folder = run_folder(spark, "test-chain")
    land(
        spark, folder, networks=[(1, "one", 1, 2, 10)], chain_heads=[(1, T0, 20)], sync_cursors=[], assets=[("a", "a", T0)],
        token_list=[(1, ZERO_ADDRESS, "n", "N", 18, "a", True), (1, TOKEN, "t", "T", 18, None, False)],
        chain_blocks=[block(10, tx(10)), block(11, tx(11)), block(12, tx(12)), block(13, tx(13, "0xjunk")), block(14)],
        tx_receipts=[receipt(10), receipt(11, 99), receipt(12)],
    )
    return folder


def test_crawl_moves_over_complete_blocks(spark, chain):
    assert rows(PC.block_cursor_advance(spark, chain)) == [(1, 10, 12, 2)]
    assert rows(J.block_catchup(spark, chain)) == [(1, 10, 13, 2)]


def test_crawl_stores_transfers_and_logs_every_round(spark, chain):
    L, folder = Landed(spark, chain), run_folder(spark, "test-crawl")
    log = CursorLog(spark, L.tables.sync_cursors, f"{folder}/cursor_log")
    windows = spark.createDataFrame([(1, 10, 20)], "chain_id long, lo long, hi long")
    J.crawl(spark, L, log, f"{folder}/transfers", windows)
    table = read_stored(spark, f"{folder}/transfers", J.CRAWL_SCHEMA)
    assert rows(table.select("tx_hash", "log_index")) == sorted(
        [(f"0xt{n}", i) for n in (10, 11, 12) for i in (None, n)], key=repr
    )
    assert rows(log.read().select("position", "version")) == [(12, 1), (13, 2)]


def drop_last_commit(checkpoint):
    """Make a stream of this test run its last micro-batch again, as after a stop before its commit."""
    commits = f"{checkpoint}/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    os.remove(f"{commits}/{last}")
    os.remove(f"{commits}/.{last}.crc")


def test_transfer_stream_continues_and_retries_late_receipts(spark, chain):
    folder = run_folder(spark, "test-stream")
    L = Landed(spark, chain)

    def outcome():
        messages = spark.read.schema(schemas.TOPIC_MESSAGES).parquet(f"{folder}/topic")
        refused = read_stored(spark, f"{folder}/state/quarantine", schemas.REFUSED_ITEMS)
        cursor = C.current_cursors(CursorLog(spark, L.tables.sync_cursors, f"{folder}/cursor_log").read())
        return (
            rows(SL.stored_transfers(spark, folder)), rows(messages.select(F.col("value").cast("string"))), rows(refused),
            rows(cursor.select("position")),
        )

    SL.ledger_run(spark, chain, folder)
    table, messages, refused, cursor = outcome()
    assert len(table) == len(messages) == 6 and cursor == [(13,)] and len(refused) == 1

    land(spark, chain, chain_blocks=[block(11, tx(11), at=T0 + datetime.timedelta(hours=1)), block(15)])
    SL.ledger_run(spark, chain, folder, max_files_per_trigger=1)
    assert outcome() == (table, messages, refused, cursor)  # a block landed again gives no second message

    land(spark, chain, tx_receipts=[receipt(13)])
    SL.ledger_run(spark, chain, folder)
    done = outcome()
    batch = J.crawl_transfers(Landed(spark, chain).blocks, Landed(spark, chain).receipts, L.registry)
    assert done[0] == rows(batch) and len(done[1]) == 7 and done[3] == [(16,)]

    drop_last_commit(f"{folder}/state/checkpoint")
    SL.ledger_run(spark, chain, folder)
    assert outcome() == done


def test_ledger_follows_newer_copies_late_receipts_and_late_prices(spark, chain):
    """However the landings are cut up, the table equals the batch result after each of them."""
    later = lambda hours: T0 + datetime.timedelta(hours=hours)
    start = 1_746_000_000
    land(spark, chain, market_charts=[])
    folder = run_folder(spark, "test-ledger")
    steps = [
        {},
        # Transaction 11 moves on to block 12, whose own one is gone; the receipt says so later.
        {"chain_blocks": [block(12, tx(11), tx(16, "0x9"), at=later(1))]},
        {"chain_blocks": [block(11, at=later(2))], "tx_receipts": [receipt(16, 12)], "market_charts": [chart("a", 0, 5, (start + 11, 2.0))]},
        # An earlier price, and a newer receipt without the log.
        {"market_charts": [chart("a", 5, 9, (start - 500, 3.0))], "tx_receipts": [receipt(13), (*receipt(11, 12)[:9], [], later(3))]},
    ]
    sizes = []
    for step in steps:
        land(spark, chain, **step)
        SL.ledger_run(spark, chain, folder, valued=True)
        want = Landed(spark, chain).valued_transfers
        assert rows(SL.stored_transfers(spark, folder, valued=True)) == rows(want.select(*VALUED_COLUMNS))
        sizes.append(want.count())
    assert sizes == [6, 7, 6, 6]

    messages = spark.read.schema(schemas.TOPIC_MESSAGES).parquet(f"{folder}/topic").select(F.col("value").cast("string")).collect()
    gone = [m.value for m in messages if '"withdrawn"' in m.value]
    assert '{"txHash":"0xt12","logIndex":12,"chainId":1,"change":"withdrawn"}' in gone
    before = len(messages), SL.stored_table(spark, f"{folder}/transfers", True).files()
    drop_last_commit(f"{folder}/state/checkpoint")
    SL.ledger_run(spark, chain, folder, valued=True)
    again = spark.read.schema(schemas.TOPIC_MESSAGES).parquet(f"{folder}/topic").count()
    assert (again, SL.stored_table(spark, f"{folder}/transfers", True).files()) == before


def test_ledger_withdraws_refused_copies_and_writes_every_amount_once(spark, chain, monkeypatch):
    """A newer copy of a block whose sender is blank, twice in it, takes the stored transfer away."""
    land(spark, chain, market_charts=[])
    folder, plans = run_folder(spark, "test-refused"), []
    compare = LG.differences

    def seen(*sides):
        found = compare(*sides)
        plans.append(found._jdf.queryExecution().optimizedPlan().toString())
        return found

    monkeypatch.setattr(LG, "differences", seen)
    SL.ledger_run(spark, chain, folder, valued=True)
    before = SL.stored_transfers(spark, folder, valued=True).select("tx_hash", "log_index")
    assert ("0xt10", None) in rows(before)
    blank = ("0xt10", " ", "0xB", "0x5")
    land(spark, chain, chain_blocks=[block(10, blank, blank, at=T0 + datetime.timedelta(hours=1))])
    SL.ledger_run(spark, chain, folder, valued=True)
    after = SL.stored_transfers(spark, folder, valued=True).select("tx_hash", "log_index")
    assert set(rows(before)) - set(rows(after)) == {("0xt10", None)} and not set(rows(after)) - set(rows(before))
    fraction = "0+$"  # the text of a value is cut here, which the check of required fields must not repeat
    assert all(plan.count(fraction) <= 2 for plan in plans)


def test_changes_of_new_transfers_are_read_without_looking_for_old_ones(spark):
    """Changes tell what happened to each transfer, and Parquet can skip those that had no stored row."""
    def transfers(*rows):
        return spark.createDataFrame([
            (1, tx_hash, log_index, log_index, TOKEN, 5, 9, "0xa", "0xb", amount, amount, None, tx_block)
            for tx_hash, log_index, amount, tx_block in rows
        ], LG.CRAWLED)

    before = transfers(("0x1", None, "1", 5), ("0x2", 0, "2", 5), ("0x3", 0, "3", 5), (None, 0, "4", 5))
    after = transfers(("0x1", None, "1", 6), ("0x2", 0, "7", 5), ("0x4", None, "8", 5), (None, 0, "4", 5))
    path = f"{run_folder(spark, 'test-changes')}/changes"
    LG.differences(before, after, LG.STORED_KEY).write.parquet(path)
    changes = LG.transfer_changes(spark.read.parquet(path))
    assert rows(changes.select("change", "tx_hash", "log_index", "raw_amount")) == [
        ("added", "0x4", None, "8"), ("changed", "0x2", 0, "7"), ("withdrawn", "0x3", 0, "3")
    ]
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert all(f"PushedFilters: [IsNotNull({side}.tx_block)]" in plan for side in ("old", "new"))


# ------------------------------------------------------------------ reports and topic streams


def test_unanswered_ranges_name_the_one_that_stops_the_asset(spark, priced):
    second = C.TIME_SEED + 60 * DAY
    found = PC.missing_chart_ranges(spark, priced).where("asset_id = 'a'").drop("seq")
    assert rows(found) == sorted([
        ("a", second, second + 60 * DAY, 1, "empty_prices", True), ("a", second + 60 * DAY, J.SYNC_NOW, 0, None, False),
    ], key=repr)


def test_block_scan_gives_the_latest_copy_of_pending_blocks(spark, chain):
    newer = T0 + datetime.timedelta(hours=1)
    land(spark, chain, chain_blocks=[block(11, tx(11), tx(12), at=newer)])
    found = PC.block_scan(spark, chain).select("block_number", "fetched_at", F.size("transactions"))
    assert rows(found) == [(10, T0, 1), (11, newer, 2)]  # the crawl takes two blocks at a time


@pytest.fixture
def topic(spark, chain):
    """Transfer messages made up here, one sent twice, with junk and another topic, over two minutes."""
    def transfer(tx_hash, token, value):
        return (f'{{"txHash":"{tx_hash}","chainId":1,"tokenAddress":"{token}","blockNumber":1,"timestamp":1746000100,'
                f'"from":"0xA","to":"","value":"{value}"}}').encode()

    values = [transfer("n", ZERO_ADDRESS, "3.0"), transfer("t", TOKEN, "1.0"), transfer("u", "0xU", "1.0"), transfer("n", ZERO_ADDRESS, "3.0"), b"oops"]
    sent = [(None, value, "token", 0, i, T0 + datetime.timedelta(seconds=25 * i), 0) for i, value in enumerate(values)]
    land(spark, chain, topic_messages=[*sent, (None, b"x", "tx", 0, 0, T0, 0)], market_charts=[chart("a", 0, 5, (1746000000, 2.0))])
    return chain
