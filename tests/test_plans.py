"""Plan checks: jobs stay in the JVM, never build cartesian products, and
read only the columns they need."""

import pytest

import support
from strata.plans import clinic, commerce

JOBS = ["dwd_order_status", "dws_order_trade", "ads_product_funnel", "ads_overall_dashboard",
        "dws_patient_clinic_summary", "dwd_prescription", "feed_quality_report",
        "purchase_running_gmv", "top_products_by_gmv", "cumulative_gmv"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_cartesian(spark, name):
    fn = getattr(commerce, name, None) or getattr(clinic, name)
    plan = _plan(fn(spark, support.data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark):
    df = clinic.dwd_department(spark, support.data_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(dep_id)]" in plan
    click = commerce.approx_daily_active_clickers(spark, support.data_dir("sf0.001"))
    assert "msg_key" not in _plan(click)
