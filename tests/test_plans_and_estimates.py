"""Plan shape of the flagship query, and approximate reports within their bounds."""

import math

from tokenlake.plans import analytics as PA
from tokenlake.plans import transfers as PT
from tokenlake.plans.context import Landed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_or_nested_loops(spark, sf001):
    plan = _plan(PT.valued_transfers(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(PA.top_transfers_usd(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_approx_active_addresses_within_five_percent(spark, sf001):
    valued = Landed(spark, sf001).valued_transfers
    valued.createOrReplaceTempView("v")
    exact = {
        (r.chain_id, r.day): r.n
        for r in spark.sql(
            """SELECT chain_id, day, count(DISTINCT a) AS n FROM (
                 SELECT chain_id, day, lower(from_address) AS a FROM v UNION ALL
                 SELECT chain_id, day, lower(to_address) FROM v)
               WHERE a <> '' AND a <> '0x0000000000000000000000000000000000000000' GROUP BY 1, 2"""
        ).collect()
    }
    got = {(r.chain_id, r.day): r.n_addresses for r in PA.approx_active_addresses(spark, sf001).collect()}
    assert set(got) == {(r.chain_id, r.day) for r in valued.select("chain_id", "day").distinct().collect()}
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_within_rank_bounds(spark, sf001):
    valued = Landed(spark, sf001).valued_transfers.filter("value_usd > 0")
    by_chain = {}
    for r in valued.select("chain_id", "value_usd").collect():
        by_chain.setdefault(r.chain_id, []).append(r.value_usd)
    for r in PA.transfer_usd_quantiles(spark, sf001).collect():
        vals = sorted(by_chain[r.chain_id])
        assert r.n == len(vals)

        def exact(p):
            p = min(max(p, 0.0), 1.0)
            return vals[max(0, math.ceil(p * len(vals)) - 1)]

        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert exact(q - 0.01) <= got <= exact(q + 0.01)


def test_revaluation_rewrites_only_changed_partitions(spark, sf001):
    import os

    from tokenlake import schemas
    from tokenlake.operators.storage import read_stored
    from tokenlake.workspace import run_folder

    table = f"{run_folder(spark, 'test-revalue')}/transfers"
    changes = PA.revalue_stored_transfers(spark, sf001, table)
    changed_parts = {(r.chain_id, str(r.day)) for r in changes.join(
        Landed(spark, sf001).valued_transfers, ["chain_id", "tx_hash"]).select("chain_id", "day").collect()}
    stored = read_stored(spark, table, schemas.TRANSFERS)
    new = Landed(spark, sf001).valued_transfers
    assert stored.count() == new.count()
    assert stored.subtract(new.select(*stored.columns)).count() == 0
    parts = {p for p in os.listdir(table) if p.startswith("chain_id=")}
    assert len(parts) >= len({c for c, _ in changed_parts})


def test_valued_transfers_read_blocks_once(spark, sf0001):
    plan = Landed(spark, sf0001).valued_transfers._jdf.queryExecution().optimizedPlan().toString()
    reads = [line for line in plan.splitlines() if "Relation" in line and "transactions#" in line]
    assert len(reads) == 1
