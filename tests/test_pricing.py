"""As-of price lookup against brute force, and the documented examples."""

import random

from tokenlake.operators import pricing


def _prices(spark, rows):
    return spark.createDataFrame(rows, "asset_id string, ts long, value double")


def test_documented_example(spark):
    prices = _prices(spark, [("a", 100, 10.0), ("a", 200, 20.0), ("z", 50, 0.0)])
    rows = spark.createDataFrame(
        [(i, "a", t) for i, t in enumerate([99, 100, 199, 200, 10**9])] + [(9, "z", 60), (10, None, 150), (11, "b", 150)],
        "id int, asset_id string, ts long",
    )
    got = {r.id: (r.price, r.price_ts) for r in pricing.asof_price(rows, prices).collect()}
    assert [got[i] for i in range(5)] == [(0.0, None), (10.0, 100), (10.0, 100), (20.0, 200), (20.0, 200)]
    assert got[9] == (0.0, 50)  # a stored zero price keeps its time
    assert got[10] == (None, None)  # no feed
    assert got[11] == (0.0, None)  # feed without prices


def test_matches_brute_force_with_small_buckets(spark):
    rnd = random.Random(7)
    price_rows = []
    for a in "abc":
        for t in sorted(rnd.sample(range(0, 2000), 40)):
            price_rows.append((a, t, float(rnd.randint(1, 99))))
    rows = [(i, rnd.choice("abcd"), rnd.randint(-50, 2500)) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, asset_id string, ts long")
    # Buckets of 37 s make intervals span many buckets and exercise the clamp.
    got = {r.id: (r.price, r.price_ts) for r in pricing.asof_price(df, _prices(spark, price_rows), bucket_seconds=37).collect()}
    for i, a, t in rows:
        cands = [(pt, v) for pa, pt, v in price_rows if pa == a and pt <= t]
        want = (max(cands)[1], max(cands)[0]) if cands else (0.0, None)
        assert got[i] == want


def test_token_usd_order_of_operations(spark):
    df = spark.createDataFrame(
        [("0.00000000015", 8, 60000.0, "x", False), ("1.5", 18, 3000.0, "y", True)],
        "value string, decimals int, price double, asset_id string, is_native_row boolean",
    )
    out = df.select(pricing.usd_value().alias("usd")).collect()
    assert [r.usd for r in out] == [90000.0, 4500.0]


def test_asof_price_shuffles_without_a_hot_key_and_equals_brute_force(spark):
    """With broadcasts off, late rows and rows without an asset are spread, and prices stay right."""
    import random

    from pyspark.sql import functions as F

    from tokenlake.operators.pricing import asof_price

    rng = random.Random(6)
    prices = {a: {rng.randrange(20 * 86400): float(i + 1) for i in range(40)} for a in ("a", "b")}
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randrange(30 * 86400)) for i in range(600)]
    stored = spark.createDataFrame([(a, t, v) for a, p in prices.items() for t, v in p.items()], "asset_id string, ts long, value double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = asof_price(spark.createDataFrame(rows, "id long, asset_id string, ts long"), stored).orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for r, (_, asset, ts) in zip(got, rows, strict=True):
        at = max((t for t in prices.get(asset, {}) if t <= ts), default=None)
        want = (None, None) if asset is None else (0.0, None) if at is None else (prices[asset][at], at)
        assert (r.price, r.price_ts) == want


def test_keyed_append_reads_only_touched_partitions(spark, tmp_path):
    import datetime

    from tokenlake.operators.storage import append_new_keys, read_stored, touched_partitions

    frame = lambda *rows: spark.createDataFrame([(c, k, datetime.date(2025, 1, d)) for c, k, d in rows], "chain_id long, k string, day date")
    path, batch = str(tmp_path / "t"), frame((1, "a", 5), (1, "b", 5))
    for rows in (frame((1, "a", 5), (2, "a", 5), (1, "z", 20)), batch, batch, frame((1, "a", 6))):
        append_new_keys(spark, rows, path, ["chain_id", "k"], batch.schema, ["chain_id", "day"])
    stored = read_stored(spark, path, batch.schema)
    assert sorted((r.chain_id, r.k, r.day.day) for r in stored.collect()) == [(1, "a", 5), (1, "b", 5), (1, "z", 20), (2, "a", 5)]
    plan = touched_partitions(stored, batch, ["chain_id", "day"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "PartitionFilters" in plan
