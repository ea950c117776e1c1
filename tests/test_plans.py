"""Physical plans: top-k without a full sort, filters pushed into the scan, no
Python evaluation, and no single-task window over the reviews."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from starboard.plans import daily, full_history, inputs
from starboard.plans.daily import window_summary
from starboard.operators.ranking import top_k


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_top15_is_take_ordered_with_pushed_filter(spark, sf0001):
    plan = plan_text(top_k(window_summary(inputs.reviews(spark, sf0001), "2015-01-02"), 15))
    assert "TakeOrderedAndProject" in plan
    assert "GreaterThan(unixReviewTime,1404259200)" in plan
    # Only the three columns the ranking needs are read.
    assert "ReadSchema: struct<overall:double,asin:string,unixReviewTime:bigint>" in plan


@pytest.mark.parametrize("job", [full_history.product_summary, full_history.window_mean,
                                 full_history.dedup_by_key, full_history.dense_id_top_k,
                                 full_history.rating_histogram, daily.trailing_window_summary])
def test_no_python_and_no_single_task_window(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan or job is full_history.dense_id_top_k


def test_full_load_rows_do_not_rejoin_reviews(spark, sf0001):
    rows = full_history.first_load_rows(inputs.reviews(spark, sf0001))
    plan = plan_text(rows)
    assert "Join" not in plan.split("===== Subqueries =====")[0] or "BroadcastHashJoin" in plan
    assert "Generate" in plan


def test_backfill_limits_per_date_before_shuffle(spark, sf0001):
    plan = plan_text(daily.backfill_top15_by_run(spark, sf0001))
    assert "WindowGroupLimit" in plan
