"""Tables that change all at once: small files, stops midway, two writers; and items refused for storage. Rows are made up."""

import datetime
import threading

import pytest
from pyspark.sql import functions as F

from tokenlake import schemas
from tokenlake.functions.addresses import TRANSFER_SIGNATURE, ZERO_ADDRESS
from tokenlake.operators.cursor_log import CursorLog
from tokenlake.operators.cursors import versioned
from tokenlake.operators.file_table import FileTable
from tokenlake.operators.storage import read_stored
from tokenlake.plans.transfers import store_refused_items
from tokenlake.workspace import run_folder

SCHEMA = "chain_id long, k int, v double, day date"
T0 = datetime.datetime(2025, 5, 1)


@pytest.fixture
def table(spark):
    """Three appends to the same days, the last of one day alone, and a day that is null."""
    first = [(1, k, float(k), datetime.date(2025, 1, 1 + k % 2)) for k in range(40)]
    schema = spark.createDataFrame(first, SCHEMA).schema
    table = FileTable(spark, run_folder(spark, "test-table"), schema, ["chain_id", "day"])
    for rows in (first[:20], [*first[20:], (1, None, None, None)], [(2, 1, 1.0, datetime.date(2025, 1, 1))]):
        table.append(spark.createDataFrame(rows, SCHEMA))
    return table


def content(table):
    return sorted(map(repr, table.read().collect()))


def test_merging_files_changes_no_row_and_runs_once(table):
    before, alone = content(table), {name for name in table.files() if "chain_id=2" in name or "HIVE" in name}
    table.merge_small_files()
    merged = table.files()
    assert content(table) == before and alone < merged.keys()
    assert {r.n_files for r in table.partitions().collect()} == {1}
    assert table.partitions().agg(F.sum("n_rows")).first()[0] == len(before)
    table.merge_small_files()
    assert table.files() == merged
    table.append(table.read().where("k = 3").withColumn("k", F.lit(99)))
    table.merge_small_files()
    assert {r.n_files for r in table.partitions().collect()} == {1} and len(content(table)) == len(before) + 1


def test_a_large_partition_is_merged_into_several_files_once(table):
    before, size = content(table), max(table.files().values())
    table.merge_small_files(target_bytes=size)
    merged = table.files()
    assert content(table) == before and any(r.n_files > 1 for r in table.partitions().collect())
    table.merge_small_files(target_bytes=size)
    assert table.files() == merged


@pytest.mark.parametrize("at", ["write", "_write_manifest"])
def test_a_stop_midway_leaves_every_row_readable_once(table, monkeypatch, at):
    before = content(table)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(FileTable, at, stop)
        with pytest.raises(InterruptedError):
            table.merge_small_files()
    assert content(table) == before
    table.merge_small_files()
    assert content(table) == before


def test_two_writers_lose_nothing(spark, table):
    before = len(content(table))
    other = FileTable(spark, table.path, table.schema, table.partition_by)
    rows = [table.read().where("k = 2").withColumn("k", F.lit(100 + i)) for i in range(2)]
    both = [threading.Thread(target=t.append, args=(r,)) for t, r in zip((table, other), rows)]
    for thread in both:
        thread.start()
    for thread in both:
        thread.join()
    assert len(content(table)) == before + 2
    # A writer that comes second with a manifest of the same number starts over from the first one's.
    number = table._manifest()[0]
    assert not table._write_manifest(number, {"files": {}, "marks": {}})


def test_two_jobs_write_cursors_under_versions_of_their_own(spark):
    landed = spark.createDataFrame([("time", "a", 5, 3, T0)], schemas.CURSOR_LOG)
    path = run_folder(spark, "test-cursors")
    start = threading.Barrier(2)

    def move(position):
        log, moves = CursorLog(spark, landed, path), spark.createDataFrame([("time", "a", position)], "kind string, key string, position long")
        start.wait()
        log.append(lambda current: versioned(moves, current))

    jobs = [threading.Thread(target=move, args=(position,)) for position in (7, 8)]
    for job in jobs:
        job.start()
    for job in jobs:
        job.join()
    log = CursorLog(spark, landed, path).read().select("position", "version").collect()
    assert sorted(r.position for r in log) == [5, 7, 8] and sorted(r.version for r in log) == [3, 4, 5]


def test_replaced_rows_leave_other_files_alone(spark, table):
    files = table.files()
    old = table.read().where("k = 4")
    row = F.struct(*old.columns)
    changes = old.select(row.alias("old"), row.withField("v", F.lit(-1.0)).alias("new"))
    table.merge(changes, ["chain_id", "k"], F.lit(True), {"batch": 7})
    assert table.read().where("k = 4").first().v == -1.0 and table.read().count() == 42
    assert len(files.keys() - table.files().keys()) == 1 and table.marks() == {"batch": 7}


def test_every_refused_item_is_accounted_for(spark):
    folder = run_folder(spark, "test-refused")
    topics = [TRANSFER_SIGNATURE, "0x" + "0" * 24 + "c" * 40, "0x" + "0" * 24 + "d" * 40]

    def land(name, *rows):
        spark.createDataFrame(rows, schemas.LANDED[name]).write.parquet(f"{folder}/{name}.parquet")

    def tx(tx_hash, value, sender="0xA"):
        return tx_hash, sender, None, value

    land("assets")
    land("token_list", (1, ZERO_ADDRESS, "n", "N", 18, None, True))
    land("chain_blocks", (1, 1, 9, T0, [tx("a", "0x5"), tx("b", "0x"), tx("c", "0x0"), tx("d", "0x5", " ")]), (2, 1, 9, T0, [tx("e", "0x1")]))
    land("backup_blocks", (1, 2, 9, T0, [tx(None, "0x5"), tx(None, "0x5"), tx("", None)]))
    logs = [("0xT", topics, data, "a", 0, i, 1) for i, data in enumerate(("0x7", "0xzz"))]
    land("tx_receipts", *[(1, key, 1, 0, "0xA", None, None, 1, 1, logs, T0) for key in ("a", "x")])
    for _ in range(2):  # the same input again adds nothing
        store_refused_items(spark, folder, f"{folder}/refused")
    found = read_stored(spark, f"{folder}/refused", schemas.REFUSED_ITEMS).select("source", "stage", "reason", "chain_id", "tx_hash", "log_index")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("tx", "amount", "empty", 1, "b", None),
        ("tx", "amount", "empty", 1, "", None),
        ("tx", "fields", "missing:from_address", 1, "d", None),
        ("tx", "fields", "missing:tx_hash", 1, None, None),
        ("tx", "fields", "missing:tx_hash", 1, None, None),
        ("tx", "unmatched", "no_native_listing", 2, "e", None),
        ("log", "amount", "not_hex", 1, "a", 1),
        ("log", "amount", "not_hex", 1, "a", 1),
        ("log", "unmatched", "no_landed_block", 1, "a", 0),
    ], key=repr)
