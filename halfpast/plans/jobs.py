"""Queries that run the dataset and scoring batch jobs end to end and read back their output."""

from __future__ import annotations

import datetime as dt
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from halfpast.cli import BUILD, SCORE, run
from halfpast.functions.numeric import from_bps
from halfpast.jobs.append import GrowingDataset
from halfpast.jobs.panel_store import PanelStore, StoreLayout
from halfpast.jobs.scoring import run_scoring_job
from halfpast.operators.audit import audit_dataset
from halfpast.operators.lags import pack_lags
from halfpast.operators.revisions import compare_datasets
from halfpast.plans import inputs
from halfpast.settings import STOCK_DAY, DateRange
from halfpast.sources import dataset_files
from halfpast.sources.dataset_files import read_dataset
from halfpast.sources.prediction_files import read_predictions
from halfpast.storage import new_shared_path, scratch_folder

BUILD_RANGE = ("2024-01-01", "2024-02-29")
RERUN_RANGE = ("2024-02-01", "2024-02-14")
SCORING_RANGE = ("2023-10-01", "2023-12-31")
NOVEMBER_RANGE = ("2023-11-01", "2023-11-30")


def _run_dataset_jobs(
    spark: SparkSession, data_dir: str, *date_ranges: tuple[str, str]
) -> str:
    """Run the dataset job for each date range into one new directory and return its path."""
    output_dir = new_shared_path(spark, "dataset")
    with scratch_folder(spark) as scratch_dir:
        input_files = inputs.restore_vendor_files(spark, data_dir, scratch_dir)
        for start, end in date_ranges:
            run(spark, BUILD, input_files, output_dir, start, end, data_dir)
    return output_dir


def dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the January-February 2024 modelling dataset from CSV, partitioned by day."""
    return pack_lags(
        read_dataset(spark, _run_dataset_jobs(spark, data_dir, BUILD_RANGE))
    )


def dataset_from_panel_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the :func:`dataset_job` dataset from a store bucketed by stock to avoid a shuffle."""
    output_dir = new_shared_path(spark, "dataset")
    with scratch_folder(spark) as scratch_dir:
        store = PanelStore(spark, f"{scratch_dir}/store", StoreLayout(n_buckets=None))
        store.add_files(
            inputs.restore_vendor_files(spark, data_dir, f"{scratch_dir}/vendor")
        )
        store.build(output_dir, *BUILD_RANGE, data_dir)
    return pack_lags(read_dataset(spark, output_dir))


def dataset_range_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset, rerun only the first two weeks of February, and return the result."""
    output_dir = _run_dataset_jobs(spark, data_dir, BUILD_RANGE, RERUN_RANGE)
    return pack_lags(read_dataset(spark, output_dir))


def dataset_job_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a build after its first commit, resume it, and return daily statistics."""

    def interrupt_job(committed_dates: list[dt.date]) -> None:
        raise InterruptedError(f"stopped after {committed_dates[-1]}")

    output_dir = new_shared_path(spark, "dataset")
    with scratch_folder(spark) as scratch_dir:
        input_files = inputs.restore_vendor_files(spark, data_dir, scratch_dir)
        run_job = partial(
            run, spark, BUILD, input_files, output_dir, *BUILD_RANGE, data_dir
        )
        with suppress(InterruptedError):
            run_job(after_commit=interrupt_job)
        run_job()
    return (
        read_dataset(spark, output_dir)
        .groupBy("trade_date")
        .agg(
            count("*").alias("n_rows"),
            count("target").alias("n_targets"),
            F.sum("sample_weight").alias("weight_sum"),
            avg("target").alias("mean_target"),
            F.max("market_regime").alias("market_regime"),
        )
    )


def dataset_append_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset through 27 February 2024, then append the next two days incrementally."""
    output_dir = new_shared_path(spark, "dataset")
    with scratch_folder(spark) as scratch_dir:
        dataset = GrowingDataset(
            spark,
            inputs.restore_vendor_files(spark, data_dir, scratch_dir),
            output_dir,
            data_dir,
        )
        dataset.build(BUILD_RANGE[0], "2024-02-27")
        for day in ("2024-02-28", "2024-02-29"):
            dataset.append(day)
    return pack_lags(read_dataset(spark, output_dir))


def dataset_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row-level diff between the build as of 8 February 2024 and the full build."""
    output_dirs = {
        end: new_shared_path(spark, "dataset") for end in ("2024-02-08", BUILD_RANGE[1])
    }
    with scratch_folder(spark) as scratch_dir:
        input_files = inputs.restore_vendor_files(spark, data_dir, scratch_dir)
        for end, output_dir in output_dirs.items():
            run(spark, BUILD, input_files, output_dir, BUILD_RANGE[0], end, data_dir)
    return compare_datasets(
        *(read_dataset(spark, output_dir) for output_dir in output_dirs.values())
    )


def export_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dataset to one flat file per day and read it back with file and row number."""
    export_dir = new_shared_path(spark, "export")
    dataset_files.export_day_files(inputs.dataset(spark, data_dir), export_dir)
    export_df = pack_lags(dataset_files.read_export(spark, export_dir))
    return export_df.select(
        "file_name", "row_no", *export_df.drop("file_name", "row_no").columns
    )


def read_stored_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read November 2023 from the stored dataset's daily CSV files into typed columns."""
    date_range = DateRange.parse(*NOVEMBER_RANGE)
    return pack_lags(
        read_dataset(spark, inputs.restore_dataset_files(spark, data_dir), date_range)
    )


def stored_dataset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored row's daily lags, regime and weight for consistency with other rows."""
    return audit_dataset(inputs.dataset(spark, data_dir))


def scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored daily files with the main model and read back the CSV predictions."""
    output_dir = new_shared_path(spark, "predictions")
    with scratch_folder(spark) as scratch_dir:
        input_files = inputs.restore_dataset_files(spark, data_dir, scratch_dir)
        run_scoring_job(spark, input_files, output_dir, *SCORING_RANGE, data_dir)
    return read_predictions(spark, output_dir)


def scoring_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output after a full run, a deep-model rerun of November, and a failed run."""
    output_dir = new_shared_path(spark, "predictions")
    with scratch_folder(spark) as scratch_dir:
        run_job = partial(
            run_scoring_job,
            spark,
            inputs.restore_dataset_files(spark, data_dir, scratch_dir),
            output_dir,
        )
        run_job(*SCORING_RANGE, data_dir)
        run_job(*NOVEMBER_RANGE, data_dir, "deep")
        with suppress(ValueError):
            run_job(*reversed(NOVEMBER_RANGE), data_dir)
    return read_predictions(spark, output_dir)


def raw_to_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dataset and scoring jobs, then join predictions to targets in the same units."""
    dataset_dir = _run_dataset_jobs(spark, data_dir, BUILD_RANGE)
    output_dir = new_shared_path(spark, "predictions")
    run(spark, SCORE, dataset_dir, output_dir, *BUILD_RANGE, data_dir)
    predictions_df = read_predictions(spark, output_dir)
    scored_df = predictions_df.join(read_dataset(spark, dataset_dir), STOCK_DAY)
    return scored_df.select(
        *predictions_df.columns, from_bps(col("target")).alias("target")
    )
