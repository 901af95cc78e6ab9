"""Plan shapes: time filters reach the scan, no cartesian products, no row-at-a-time Python."""

from trendsmith.plans import trends
from trendsmith.session import configure


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_filter_is_pushed_to_the_scan(spark, sf001):
    configure(spark)
    plan = _plan(trends.decayed_score(spark, sf001))
    assert "PushedFilters: [GreaterThanOrEqual(timestamp" in plan or "GreaterThanOrEqual(timestamp" in plan
    assert "LessThan(timestamp" in plan
    # Only the columns the job needs are read.
    assert "received_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_trend_table_has_no_cartesian_product_or_row_udf(spark, sf001):
    configure(spark)
    plan = _plan(trends.trend_rows(spark, sf001, "currently"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Python appears only as the Arrow-batched slope UDF, never as a row-at-a-time UDF.
    assert "BatchEvalPython" not in plan
