"""Batch jobs with side effects: load the stored tables, score them, refresh the report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefit.config import DEFAULT_CONFIG, ReadinessConfig
from drivefit.functions.scalar import annotation_ghost
from drivefit.operators import flatten, reports, scores
from drivefit.plans.tables import Fleet
from drivefit.sources.store import TableStore, UpsertResult


REPORT_TABLE = "scene_report"
REPORT_SCHEMA = (
    "position BIGINT, scene_token STRING, d1_sensor_coverage DOUBLE, d2_frame_completeness DOUBLE, d3_timestamp_alignment DOUBLE, "
    "d4_annotation_validity DOUBLE, d5_scene_diversity DOUBLE, drs_score DOUBLE, scene_name STRING, description STRING, readiness_band STRING"
)
STORED_TABLES = ("scenes", "samples", "sensor_data", "annotations")


def flattened_batch(fleet: Fleet, table: str) -> DataFrame:
    """The flattened batch of a raw export for one stored table, in file order (position columns kept)."""
    if table == "scenes":
        return flatten.flatten_scenes(fleet.raw("scene"))
    if table == "samples":
        return flatten.flatten_samples(fleet.raw("scene_sample"))
    if table == "sensor_data":
        return flatten.flatten_sensor_data(fleet.raw("sample_data"), fleet.raw("calibrated_sensor"), fleet.raw("sensor"))
    return flatten.flatten_annotations(fleet.raw("sample_annotation"), fleet.raw("object_instance"), fleet.raw("category"))


def load_all(fleet: Fleet, store: TableStore, count: bool = True) -> list[UpsertResult]:
    """Upsert all four flattened batches in one commit, so a stored load is whole or absent.

    Loading twice equals loading once.  With `count`, batch and stored row
    counts are measured for the report.
    """
    return store.load({table: flattened_batch(fleet, table) for table in STORED_TABLES}, count=count)


def load_report(spark: SparkSession, results: list[UpsertResult]) -> DataFrame:
    """The load summary as a DataFrame: table_name, batch_rows, stored_rows."""
    return spark.createDataFrame(
        [(r.table, r.batch_rows, r.stored_rows) for r in results],
        "table_name STRING, batch_rows BIGINT, stored_rows BIGINT",
    )


def stored_annotation_flags(annotations: DataFrame) -> DataFrame:
    """Stored annotations with the `valid` and `ghost` flags the scores read."""
    return annotations.select(
        "sample_token", "category_name", F.col("valid_flag").alias("valid"), annotation_ghost().alias("ghost")
    )


def stored_dimensions(store: TableStore, config: ReadinessConfig = DEFAULT_CONFIG, at: int | None = None) -> DataFrame:
    """Unrounded D1-D5 from the stored tables (already one row per token, already flattened), as after commit `at`."""
    sensor_data = store.read("sensor_data", at=at).where(F.col("is_key_frame"))
    annotations = stored_annotation_flags(store.read("annotations", at=at))
    return scores.unrounded_dimensions(
        sensor_data, store.read("samples", at=at), store.read("scenes", at=at), annotations, config
    )


def score_store(store: TableStore, config: ReadinessConfig = DEFAULT_CONFIG, at: int | None = None) -> DataFrame:
    """Rounded scores of every stored scene (unsorted), as after commit `at`."""
    return scores.drs(stored_dimensions(store, config, at), config)


def readiness_run(fleet: Fleet, store: TableStore) -> DataFrame:
    """Whole batch job: read raw tables, flatten, store idempotently, score everything stored."""
    load_all(fleet, store, count=False)
    return score_store(store, fleet.config)


def refresh_report(store: TableStore, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score the stored tables once and store the table behind every report view.

    The views of `drivefit.plans.views` read the stored table, so they never
    score anything again.
    """
    labels = store.read("scenes").select(
        F.col("token").alias("scene_token"), F.col("name").alias("scene_name"), "description"
    )
    store.write(REPORT_TABLE, reports.report_table(score_store(store, config).join(labels, "scene_token", "left"), config))
    return stored_report(store)


def stored_report(store: TableStore) -> DataFrame:
    """The report table as it was last refreshed."""
    return store.read(REPORT_TABLE, REPORT_SCHEMA)


def dataset_report(fleet: Fleet, store: TableStore) -> DataFrame:
    """Load a dataset, score everything stored, and return the leaderboard from the stored report."""
    load_all(fleet, store, count=False)
    return refresh_report(store, fleet.config).select(
        "position", "scene_token", "scene_name", "description", "drs_score", "readiness_band")
