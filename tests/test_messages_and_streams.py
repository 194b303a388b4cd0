"""Message encoding, parsing, quarantine and streams that must equal batch results."""

import datetime

from tokenlake import schemas
from tokenlake.operators import messages as MS

T0 = datetime.datetime(2025, 5, 1)


def _messages(spark, values):
    return spark.createDataFrame(
        [(None, v if v is None else v.encode(), "token", 0, i, T0, 0) for i, v in enumerate(values)], schemas.TOPIC_MESSAGES
    )


def test_encode_parse_round_trip(spark):
    rows = spark.createDataFrame(
        [(1, "0xh", None, None, "0x00", 7, 99, "0xa", "", "1.5"), (2, 'q"\\', 3, 4, "0xt", 8, 100, "0xb", "0xc", "0.0")],
        "chain_id long, tx_hash string, tx_index int, log_index int, token_address string, block_number long, "
        "ts long, from_address string, to_address string, value string",
    )
    msgs = MS.encode_messages(rows).collect()
    native = next(m.message for m in msgs if m.chain_id == 1)
    assert native == ('{"txHash":"0xh","chainId":1,"tokenAddress":"0x00","blockNumber":7,"timestamp":99,'
                      '"from":"0xa","to":"","value":"1.5"}')
    back = MS.parse_messages(_messages(spark, [m.message for m in msgs])).drop("topic", "partition", "offset")
    assert sorted(back.select(*rows.columns).collect()) == sorted(rows.collect())


def test_quarantine_reasons(spark):
    # Payloads made up for the test: heartbeats, junk and a truncated object.
    values = [None, "", "oops", '{"txHash":"a"', '{"message":"Hello"}', '{"message":123}',
              '{"txHash":"h","chainId":1,"tokenAddress":"0x0","blockNumber":1,"timestamp":1,"from":"a","to":"","value":"1.0"}']
    got = {r.offset: r.reason for r in MS.message_quarantine(_messages(spark, values)).collect()}
    assert got == {0: "empty", 1: "empty", 2: "malformed", 3: "malformed", 4: "missing_fields", 5: "missing_fields"}
    parsed = {r.offset: r.corrupt_record for r in MS.parse_messages(_messages(spark, values)).collect()}
    assert parsed[2] == "oops" and parsed[0] is None and parsed[1] is None and parsed[4] is None


def test_what_counts_as_one_object(spark):
    # Payloads made up for the test: fields named twice, nested values, and text before or after an object.
    good = ['{"txHash":"a","txHash":"b"}', ' {"x":{"y":[1,{}]}} ', "{}", '{"value":1.5}']
    bad = ["{}{}", "{},{}", "{} x", "[{}]", "{}]", "{}]}", "x{}", '"{}"', "null", "1", "{"]
    parsed = {r.offset: r.corrupt_record for r in MS.parse_messages(_messages(spark, good + bad)).collect()}
    assert [parsed[i] for i in range(len(good + bad))] == [None] * len(good) + bad


def test_route_payloads(spark):
    df = spark.createDataFrame(
        [(None, None, "token", 0, 0, T0, 0), (None, b"", "tx", 0, 1, T0, 0), (None, b"{}", "Token", 0, 2, T0, 0)],
        schemas.TOPIC_MESSAGES,
    )
    got = {r.offset: (r.route, r.payload) for r in MS.topic_route(df).collect()}
    assert got == {0: ("token", "{}"), 1: ("tx", "{}"), 2: ("unknown", "{}")}
