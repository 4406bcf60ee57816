"""Physical plans: filters reach the scan, columns are pruned, lookups are broadcast."""

import contextlib
import io
from trendlake.plans import reports


def _plan(df) -> str:
    df.collect()  # adaptive execution settles the final plan
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_regional_engagement_pushes_filters_prunes_columns_and_broadcasts(spark, data_dir):
    plan = _plan(reports.regional_engagement(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [In(region, [ca,gb,us]), IsNotNull(category_id)]" in plan
    stats_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "views" in line][0]
    assert "title" not in stats_schema and "description" not in stats_schema
    assert "BroadcastHashJoin" in plan


def test_previous_day_lookup_is_an_equi_join(spark, data_dir):
    plan = _plan(reports.trend_rank_changes(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
