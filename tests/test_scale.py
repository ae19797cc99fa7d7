"""Query plan properties that determine whether the jobs scale to large and skewed tables."""

import inspect
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.datasets import write_dataset
from tests.support import (
    DAY,
    NEXT_DAY,
    assert_matches_sql,
    make_change,
    data_files,
    line,
    get_physical_plan,
    collect_rows,
    create_silver_df,
    corrupt_files,
    write_day_table,
)
from waybill.cli.commands import COMMAND_GROUPS
from waybill.delivery.breakdowns import performance_in_period
from waybill.maintenance.sql import STATUS_HISTORY_SQL
from waybill.maintenance.status_history import status_history
from waybill.operators.joins import null_safe_join
from waybill.plans.gold import DELIVERY, SHIPPING, SUPPLIER
from waybill.plans.silver import clean_bronze
from waybill.sources import dataset

SILVER_ANALYSES = [
    function
    for group in ("check", "delivery", "products", "customers", "estimate")
    for function in COMMAND_GROUPS[group].commands.values()
    if inspect.get_annotations(function).get("silver") is DataFrame
]


def get_scanned_columns(plan: str) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return {name for columns in scans for name in re.findall(r"(\w+)#", columns)}


@pytest.fixture(scope="module")
def silver(spark, datasets):
    return dataset.silver_lines(spark, datasets["sample"])


@pytest.mark.parametrize(
    ("table", "columns"), [(DELIVERY, 6), (SUPPLIER, 9), (SHIPPING, 6)]
)
def test_gold_prunes_columns_and_avoids_expand(silver, table, columns):
    plan = get_physical_plan(table.build(silver))
    assert len(get_scanned_columns(plan)) == columns
    assert "Expand" not in plan and plan.count("Exchange") == 2


@pytest.mark.parametrize(
    "analysis", SILVER_ANALYSES, ids=lambda analysis: analysis.__name__
)
def test_analyses_prune_columns_and_avoid_cross_joins_and_python_udfs(silver, analysis):
    plan = get_physical_plan(analysis(silver))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert len(get_scanned_columns(plan)) <= 16


def test_lines_are_partially_deduplicated_before_shuffle(spark, datasets):
    plan = get_physical_plan(
        clean_bronze(dataset.bronze_lines(spark, datasets["sample"]))
    )
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_status_history_matches_sql_when_a_key_spans_multiple_tasks(
    spark, tmp_path, sql_settings
):
    rng = random.Random(6)
    variants = [{"order_status": "OPEN"}] * 4 + [
        {"order_status": None},
        {"is_deletion": True},
    ]
    skewed_changes = [
        make_change(
            change_id,
            rng.randrange(400) / 3600,
            order_id,
            order_item_id=None,
            **rng.choice(variants),
        )
        for change_id, order_id in enumerate([1] * 10 + [2] * 300 + [3] * 10)
    ]
    noop_changes = [
        make_change(1000 + second, second / 3600, order_id=4) for second in range(300)
    ]
    data_dir = write_dataset(tmp_path, line_changes=skewed_changes + noop_changes)
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert_matches_sql(
        status_history(dataset.line_changes(spark, data_dir)),
        data_dir,
        STATUS_HISTORY_SQL,
    )


def test_performance_in_period_prunes_other_partitions(spark, tmp_path):
    table = write_day_table(
        create_silver_df(spark, line(1), line(2, order_date=NEXT_DAY)), tmp_path
    )
    corrupt_files(data_files(table, NEXT_DAY))
    assert collect_rows(
        performance_in_period(spark, table.path, DAY, DAY), "total_orders"
    ) == [(1,)]


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, sql_settings):
    sql_settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    offset = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 7 + 1).cast("int")
    df = spark.range(90_000, numPartitions=12).withColumn(
        "order_date", F.date_add(F.lit(DAY), offset)
    )
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in data_files(write_day_table(df, tmp_path), DAY)
    ]
    assert sum(rows_per_file) == 30_000 and max(rows_per_file) <= 10_000


def test_join_with_own_aggregate_splits_skewed_key(spark, sql_settings):
    sql_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    df = spark.range(90_000, numPartitions=12).selectExpr(
        "id", "IF(id % 20 = 0, id, 0) AS key"
    )
    joined_df = null_safe_join(
        df, df.groupBy("key").agg(F.min("id").alias("least")), ["key"]
    ).where("id <= least")
    assert len(joined_df.collect()) == 4500
    assert "skew=true" in get_physical_plan(joined_df)
