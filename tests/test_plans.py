"""Tests for physical plan properties that keep the operators fast on large and skewed data."""

import re

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from halfpast.operators.increments import bar_increments
from halfpast.operators.panel import join_bars_daily
from halfpast.plans import features, steps, targets
from halfpast.settings import LagLayout
from halfpast.sources.dataset_files import write_dataset
from tests.support import data_folder, make_dataset, day


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", [features.bar_increments, features.intraday_lags])
def test_unskewed_bars_are_shuffled_and_sorted_once(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, data_dir))
    assert (plan.count("Exchange "), plan.count("- Sort ["), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_session_marks_use_partial_aggregation_and_column_pruning(
    spark, data_dir, plan_of
):
    _, before_shuffle = plan_of(targets.session_marks(spark, data_dir)).split(
        "Exchange "
    )
    assert "partial_max" in before_shuffle
    assert "remark" not in before_shuffle
    assert "cum_volume" not in before_shuffle


@pytest.mark.parametrize("query", [steps.build_dataset, features.liquidity_weights])
def test_only_per_day_tables_are_broadcast(
    spark, data_dir, plan_of, tiny_limits, query
):
    plan = plan_of(query(spark, data_dir))
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)#\d+\]", plan)) == {"trade_date"}
    assert set(re.findall(r"windowspecdefinition\((\w+)", plan)) <= {"stock_id"}
    assert not re.search("NestedLoop|Cartesian", plan)


def test_dataset_plan_limits_scans_and_shuffles_with_dense_stock(
    spark, plan_of, tiny_limits
):
    plan = plan_of(steps.build_dataset(spark, data_folder("sf0.1")))
    assert "WindowGroupLimit" in plan
    assert (plan.count("FileScan "), plan.count("Exchange hashpartitioning")) == (4, 8)


def test_hot_stock_day_key_triggers_skew_join(spark, plan_of, tiny_limits):
    stock_id = when(col("id") % 2 == 0, 0).otherwise(col("id")).cast("string")
    join_keys = {"stock_id": stock_id, "trade_date": lit(day(2))}
    bars_df = (
        spark.range(200_000).where("id % 2 = 0 OR id < 500").withColumns(join_keys)
    )
    daily_df = (
        spark.range(1, 500, 2).union(spark.range(1)).withColumns(join_keys).drop("id")
    )
    panel_df = join_bars_daily(bars_df, daily_df)
    assert panel_df.toArrow().num_rows == 100_250
    assert "skew=true" in plan_of(panel_df)


def test_increments_for_hot_stock_day_are_split_across_tasks(spark, many_partitions):
    ticks_df = spark.range(1, 100_001).selectExpr(
        "'HOT' AS stock_id",
        "DATE '2024-01-02' AS trade_date",
        "TIMESTAMP_NTZ '2024-01-02 10:00:00' + id * INTERVAL '0.003' SECOND AS ts",
        "0D AS cum_ret",
        "id * 7D AS cum_volume",
        "'20240102.csv' AS file_name",
    )
    increments_df = bar_increments(ticks_df).withColumn("task", spark_partition_id())
    task_counts = increments_df.groupBy("task", "bar_volume").count().toPandas()
    assert set(task_counts.bar_volume) == {7}
    assert task_counts["count"].sum() == 100_000
    assert task_counts["count"].max() < 25_000


def test_large_date_partition_is_written_by_multiple_tasks(
    spark, tmp_path, tiny_limits
):
    stock_ids = explode(sequence(lit(1), lit(20_000)))
    day_df = (
        make_dataset(spark, [{}])
        .withColumn("stock_id", stock_ids)
        .repartition(8, "stock_id")
    )
    day_df.write.parquet(str(tmp_path / "rows"))
    write_dataset(
        spark.read.parquet(str(tmp_path / "rows")), str(tmp_path), LagLayout(1, 1)
    )
    assert len(list((tmp_path / "day=2024-01-02").glob("*.csv"))) > 1
