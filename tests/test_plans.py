"""Plan shape and algebraic properties of the comparison."""
import random
from decimal import Decimal as D

from hypothesis import given, settings, strategies as st

from twinbook.operators import compare, scope, warehouse
from twinbook.plans import cases, jobs
from twinbook.sources import roster
from twinbook.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_alignment_is_one_shuffle(spark):
    tool = spark.createDataFrame([("a", "1"), ("b", "2")], "k STRING, t STRING")
    db = spark.createDataFrame([("a", D(1))], "k STRING, d DECIMAL(18,2)")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(compare.reconcile_long(tool, db, ["k"], [("t", "d")]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_warehouse_rollups_stay_in_the_jvm_and_leave_the_shop_column_bare(spark, data_dir):
    t, sids = Tables(spark, f"{data_dir}/sf0.001"), spark.createDataFrame([("1",)], "sid STRING")
    span = "2026-01-01", "2026-12-31"
    for side in (warehouse.monthly_rollup(t.settlement_daily, sids, ["sid"], ["settlement_units"], "settlement_date", *span),
                 warehouse.latest_plus_sums(t.traffic_daily, sids, ["sid"], ["cate_rank"], ["sessions_total"],
                                            "report_date", *span)):
        plan = "\n".join(line for line in side._jdf.queryExecution().optimizedPlan().toString().splitlines()
                         if "_roster_sid" not in line or "Join" in line)       # the roster side is converted
        for node in ("EvalPython", "MapInPandas", "MapInArrow", " cast(sid", "(cast(sid"):
            assert node not in plan


def test_a_table_partitioned_by_shop_reads_only_roster_shops(spark, data_dir, tmp_path):
    t = Tables(spark, f"{data_dir}/sf0.001")
    t.settlement_daily.write.partitionBy("sid").parquet(str(tmp_path / "rows"))
    parted, sids = spark.read.parquet(str(tmp_path / "rows")), cases.sids(t, roster.TEXT_TOOL)
    kept = scope.scope_to_roster(parted, sids)
    scan = warehouse.warehouse_scan(spark, parted, sids, ["sid", "msku"], "settlement_date", "2026-01-01", "2026-12-31")
    for frame in (kept, scan):
        assert "dynamicpruning" in _plan(frame)
    assert kept.count() == jobs.scope_to_roster(spark, t.base_dir).count() > 0


def test_latest_rows_are_found_without_sorting_the_table(spark, data_dir):
    """Rows are sorted only above the join that leaves the latest day."""
    plan = _plan(jobs.latest_row(spark, f"{data_dir}/sf0.001"))
    assert "Sort [" in plan.split("ShuffledHashJoin")[0] and "Sort [" not in plan.split("ShuffledHashJoin")[1]


def test_results_ignore_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), str(rnd.randint(0, 9))) for _ in range(200)]
    tool = spark.createDataFrame(rows, "k STRING, t STRING")
    db = spark.createDataFrame([(k, D(v)) for k, v in rows[::3]], "k STRING, d DECIMAL(18,2)")

    def result(t, d):
        out = compare.reconcile_long(t, d, ["k"], [("t", "d")]).collect()
        return sorted((tuple(r) for r in out), key=repr)
    assert result(tool, db) == result(tool.repartition(7), db.repartition(3, "k"))


values = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2,
                                          allow_nan=False, allow_infinity=False))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), values, values), max_size=12),
       st.sampled_from(["0", "0.01", "1"]), st.sampled_from(["0.01", "1", "5"]))
def test_raising_tolerance_never_adds_failures(spark, rows, low, high):
    if D(high) < D(low):
        low, high = high, low
    tool = spark.createDataFrame([(k, None if t is None else str(t)) for k, t, _ in rows],
                                 "k STRING, t STRING")
    db = spark.createDataFrame([(k, d) for k, _, d in rows], "k STRING, d DECIMAL(18,2)")

    def failed(tol):
        return {r["k"] for r in compare.reconcile_long(tool, db, ["k"], [("t", "d")], tol).collect()
                if not r["passed"]}
    assert failed(high) <= failed(low)
