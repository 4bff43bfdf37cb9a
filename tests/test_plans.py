"""Plan shape: work stays in the JVM, filters and pruning reach the scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstream.operators import decode, search
from shopstream.plans import catalog
from shopstream.sources import tables

JOBS = [
    catalog.dau_hourly, catalog.report_totals, catalog.report_hours, catalog.alert_windows,
    catalog.coupon_alerts, catalog.sale_detail, catalog.sale_user_enrich, catalog.search_batch_job,
    catalog.keyword_hits_dict, catalog.late_arrivals, catalog.order_line_full_outer,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_pairs_of_everything(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def test_change_feed_filters_reach_the_scan(spark, sf001):
    plan = catalog.gmv_daily(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(db_name), IsNotNull(entry_type), EqualTo(db_name,shop), EqualTo(entry_type,ROWDATA)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(catalog.redelivered_records(spark, sf001))
    assert "ReadSchema: struct<topic_partition:int,msg_offset:bigint>" in plan
    dau = plan_of(catalog.dau_daily(spark, sf001))
    assert "arrival_ts" not in dau.split("ReadSchema:")[1].split("\n")[0]


def test_json_is_parsed_once_per_record(spark, sf001):
    plan = plan_of(catalog.decode_startup(spark, sf001))
    assert plan.count("parseJson") == 1


def test_record_fields_are_looked_up_once_and_only_if_needed(spark, sf001):
    actions = plan_of(decode.app_actions(tables.read_table(spark, sf001, tables.EVENT_LOG)))
    assert actions.count("$.ts, LongType") == 1
    assert "$.evid" in actions and "$.appid" not in actions


def test_records_are_told_to_be_objects_without_describing_their_fields(spark, sf001):
    plan = plan_of(catalog.message_rejects(spark, sf001))
    assert "schemaOfVariant(variant_get(_e" not in plan and "$[0]" in plan


def test_ranking_splits_the_hits_of_one_request(spark):
    hits = spark.range(5000).select(
        F.lit(1).cast("bigint").alias("request_id"), F.format_string("line%05d", "id").alias("order_detail_id"), (F.col("id") % 7 / 3).alias("score")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = search.ranked(hits)
        assert "row_number() windowspecdefinition(request_id" in (plan := plan_of(found)) and "_part" in plan
        rows = found.orderBy("rank").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = sorted((-(i % 7), f"line{i:05d}") for i in range(5000))
    assert [(r["rank"], r.order_detail_id) for r in rows] == [(n + 1, line) for n, (_, line) in enumerate(expected)]
