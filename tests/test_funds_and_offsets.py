"""Fund tracing, holdings by day and lost offsets, on rows made up here."""

import datetime

from tokenlake import schemas
from tokenlake.functions.addresses import ZERO_ADDRESS
from tokenlake.operators import analytics as A
from tokenlake.operators import messages as MS
from tokenlake.operators.tracing import busiest_sender, fund_moves, fund_trace

T0 = datetime.datetime(2025, 5, 1)
DAY = 86400
MOVES = "chain_id long, from_address string, to_address string, raw_amount string, ts long"


def test_trace_follows_transfers_in_time(spark):
    moves = fund_moves(spark.createDataFrame(
        [(1, "s", "a", "5", 10), (1, "a", "b", "5", 9), (1, "a", "c", "5", 10), (1, "c", "d", "1", 30), (1, "s", "d", "1", 40),
         (1, "d", "b", "1", 35), (1, "b", "s", "1", 50), (2, "a", "x", "5", 99), (2, "s", "y", "1", 1), (1, "s", "n", "0", 1),
         (1, "s", "", "1", 1), (1, "s", None, "1", 1), (1, "s", ZERO_ADDRESS, "1", 1)], MOVES,
    ))
    assert busiest_sender(moves) == "a"  # as often as s
    got = {(r.chain_id, r.address): r.first_ts for r in fund_trace(moves, "s").collect()}
    assert got == {(1, "a"): 10, (1, "c"): 10, (1, "d"): 30, (1, "b"): 35, (2, "y"): 1}
    assert fund_trace(moves, "nobody").count() == 0


def test_holdings_add_up_by_day(spark):
    transfers = spark.createDataFrame(
        [(1, "a", "b", "5", 10, ZERO_ADDRESS), (1, "b", "a", "2", 20, ZERO_ADDRESS), (1, "b", "", "9", DAY * 3, ZERO_ADDRESS),
         (1, "a", "b", "4", 5, "0xunlisted")], MOVES + ", token_address string",
    )
    registry = spark.createDataFrame(
        [(1, ZERO_ADDRESS, "coin", 1, True, True)],
        "chain_id long, token_address string, asset_id string, decimals int, is_native boolean, is_tracked boolean",
    )
    prices = spark.createDataFrame([("coin", DAY, 2.0)], "asset_id string, ts long, value double")
    got = {
        (r.token_address, r.address, r.day.day): (r.balance_raw, r.price_ts, r.balance_usd)
        for r in A.holdings_history(transfers, registry, prices).collect()
    }
    assert got == {
        (ZERO_ADDRESS, "a", 1): ("-3", None, 0.0), (ZERO_ADDRESS, "b", 1): ("3", None, 0.0),
        (ZERO_ADDRESS, "b", 4): ("-6", DAY, -1.2), ("0xunlisted", "a", 1): ("-4", None, None), ("0xunlisted", "b", 1): ("4", None, None),
    }


def _messages(spark, *at):
    return spark.createDataFrame(
        [(None, b"x", topic, part, offset, T0 + datetime.timedelta(seconds=s), 0) for topic, part, offset, s in at], schemas.TOPIC_MESSAGES
    )


def test_lost_offsets_lie_between_held_ones(spark):
    held = _messages(spark, ("t", 0, 3, 0), ("t", 0, 3, 0), ("t", 0, 4, 0), ("t", 0, 9, 0), ("t", 1, 20, 0), ("u", 0, 1, 0), ("u", 0, 3, 0))
    for bucket in (2, 100):
        assert sorted(tuple(r) for r in MS.lost_offsets(held, bucket).collect()) == [("t", 0, 5, 8, 4), ("u", 0, 2, 2, 1)]


def test_replay_takes_all_messages_between_two_offsets(spark):
    sent = _messages(spark, ("t", 0, 1, 5), ("t", 0, 2, 12), ("t", 0, 3, 7), ("t", 0, 4, 25), ("t", 0, 5, 13), ("t", 1, 1, 3), ("t", 2, 1, 15))
    start = int(T0.timestamp()) + 10
    kept = MS.topic_batch_scan(sent, ["t"], *MS.offsets_between(sent, start, start + 10))
    assert sorted((r.partition, r.offset) for r in kept.collect()) == [(0, 2), (0, 3), (2, 1)]
