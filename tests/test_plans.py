"""Plan checks: built-in expressions only, pruned and filtered scans,
pre-aggregation below joins, pruned archive partitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.operators import retention as R
from orderlake.plans import dashboard, reports
from orderlake.sources import sinks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", [reports.top_selling_products, reports.report_kpis,
                                 reports.delivery_timeline_hourly, reports.price_orders,
                                 dashboard.order_dashboard_report])
def test_no_python_evaluation(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "PythonEval" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_line_metrics_read_only_the_fields_they_use(spark, folder):
    plan = _plan(reports.top_selling_products(spark, folder))
    assert "order_items:array<struct<product_id:bigint,quantity:int>>" in plan
    assert "order_item_id" not in plan
    assert "Or(IsNull(archived),Not(EqualTo(archived,true)))" in plan


def test_units_aggregate_before_the_catalog_join(spark, folder):
    df = reports.units_by_product_name(spark, folder)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.find("Join Inner")
    assert join_at > 0
    # The aggregate by product id sits below the join.
    assert "Aggregate [product_id" in text[join_at:]


def test_archive_check_reads_only_the_selected_dates(spark, live, scratch):
    archive = f"{scratch}/archive"
    decision = R.decide_archive(live, "2024-03-10")
    sinks.write_archive(R.select_for_archive(live, decision), archive, decision.partitions)
    assert decision.partitions == ((dt.date(2024, 3, 7), dt.date(2024, 3, 8)), False)
    retry = sinks.new_archive_rows(R.select_for_archive(live, decision), archive, decision.partitions)
    plan = _plan(retry)
    assert "PartitionFilters: [order_date#" in plan or "PartitionFilters: [isnotnull(order_date" in plan
    assert "2024-03-07" in plan or "19789" in plan
    assert retry.isEmpty()


def test_hot_product_lines_are_split_by_adaptive_execution(spark):
    from orderlake.operators import documents as D
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        # Made-up lines: two thirds of them name product 7.
        lines = spark.range(200_000).select(
            F.lit("x").alias("_id"), F.lit(0).alias("pos"),
            F.when(F.col("id") % 3 == 0, F.col("id") % 500).otherwise(F.lit(7)).alias("product_id"),
            F.lit(1).alias("quantity"), F.lit(None).cast("decimal(18,2)").alias("price"))
        products = spark.range(500).select(
            F.col("id").alias("product_id"), F.lit("n").alias("name"), F.lit("c").alias("category"),
            F.lit(1).cast("decimal(18,2)").alias("price"), F.lit(None).cast("decimal(18,2)").alias("cost"),
            F.lit(1).cast("long").alias("warehouse_id"))
        joined = D.items_with_products(lines, products)
        assert len(joined.collect()) == 200_000
        assert "SortMergeJoin(skew=true)" in _plan(joined)
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
