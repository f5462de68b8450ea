"""Jobs without a fixed output: approximate reports, previews, models, the propensity model and plans."""

from __future__ import annotations

import datetime as dt

from helpers import duck, tables

from shoplake.plans import activity, basics, checks, models, schedule
from shoplake.plans.changes import current
from shoplake.specs import ORDERS


def test_approx_active_customers_within_five_percent(spark):
    sf = tables("sf0.01")
    exact = {
        r[0]: r[1]
        for r in duck(sf).sql(
            f"SELECT CAST(timezone('UTC', event_time) AS DATE), count(DISTINCT customer_id) "
            f"FROM ({activity.DEDUP_ACTIVITY_SQL}) GROUP BY 1"
        ).fetchall()
    }
    approx = {r.event_date: r.active_customers for r in activity.approx_active_customers_daily(spark, sf).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_preview_returns_distinct_rows_of_the_table(spark, small):
    preview = basics.preview_table(spark, small)
    table = current(spark, small, ORDERS)
    assert preview.count() == min(10, table.count())
    assert preview.exceptAll(table).count() == 0
    assert preview.distinct().count() == preview.count()


def test_quality_results_follow_the_suite(spark, small):
    rows = {r.constraint: r for r in checks.quality_results(spark, small).collect()}
    summary = checks.verify_suite(spark, small).first()
    assert set(rows) == {"size", "min(price)", "complete(order_id)", "unique(order_id)", "non_negative(price)"}
    assert sum(r.constraint_status == "Failure" for r in rows.values()) == summary.failed_constraints
    assert {r.check_status for r in rows.values()} == {summary.check_status}
    assert all((r.constraint_message == "") == (r.constraint_status == "Success") for r in rows.values())


def test_models_are_built_upstream_first():
    order = [m.name for m in models.build_order(models.LAKE_MODELS)]
    assert order.index("my_first_model") < order.index("my_second_model")


def test_strict_order_date_parsing_fails_on_the_feed(spark, odd):
    import pytest

    with pytest.raises(Exception, match="invalid yyyy-MM-dd date"):
        basics.parse_order_date(spark, odd, strict=True).collect()


def test_scheduled_run_records_every_step(spark, small):
    log = schedule.scheduled_lake_run(spark, small, as_of=dt.date(2027, 1, 1))
    steps = {(r.step_name, r.table_name, r.process_type): r.status for r in log.collect()}
    for table in ("customers", "products", "orders"):
        assert steps[("staging", table, "full_load")] == "success"
        assert steps[("mastering", table, "cdc")] == "success"
    assert steps[("aggregation", "orders", "full_load")] == "success"
    assert steps[("tests", "models", "sql")] == "failure"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_activity_text_is_parsed_once_per_record(spark, small):
    plan = _plan(activity.dedup_activity(spark, small))
    assert plan.count("parseJson") == 1


def test_projections_and_filters_reach_the_scan(spark, small):
    plan = _plan(checks.check_min(spark, small))
    assert "ReadSchema: struct<price:double>" in plan
    plan = _plan(checks.test_unique(spark, small))
    assert "PushedFilters: [IsNotNull(process_type), IsNotNull(ingestion_date), EqualTo(process_type,full_load)" in plan
    assert "ReadSchema: struct<order_id:bigint,process_type:string,ingestion_date:string>" in plan


def test_master_and_curated_zones_are_catalog_tables(spark, small):
    from shoplake.plans import zones

    curated = zones.orders_zone_run(spark, small, as_of=dt.date(2027, 1, 1))
    assert sorted(spark.table("curated.orders_aggregated").collect()) == sorted(curated.collect())
    assert "quantity_plus_1" in spark.table("master.orders").columns
