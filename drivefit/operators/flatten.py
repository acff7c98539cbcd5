"""Flatten raw metadata into the four stored tables.

Each function maps raw rows one to one (repeats included); resolving repeated
tokens is the job of the upsert.  Position columns, when present, pass
through so that the upsert can tell which repeat is the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefit.functions.scalar import annotation_valid
from drivefit.operators.joins import fail_unmatched
from drivefit.schemas import STORED_SCHEMAS, column_names
from drivefit.sources.raw import POSITION_COLUMNS

KEYFRAME_COLUMNS = [
    "token", "sample_token", "calibrated_sensor_token", "timestamp", "is_key_frame",
    "ego_pose_token", "filename",
]


def _with_position(df: DataFrame, names: list[str]) -> DataFrame:
    extra = [c for c in POSITION_COLUMNS if c in df.columns]
    return df.select(*names, *extra)


def flatten_scenes(scene: DataFrame) -> DataFrame:
    """Raw scene rows projected to the seven stored scene columns, unchanged."""
    return _with_position(scene, column_names(STORED_SCHEMAS["scenes"]))


def flatten_samples(scene_sample: DataFrame) -> DataFrame:
    """Raw sample rows projected to the five stored sample columns, unchanged."""
    return _with_position(scene_sample, column_names(STORED_SCHEMAS["samples"]))


def keyframe_filter(sample_data: DataFrame) -> DataFrame:
    """Sensor records that are key frames; false and null `is_key_frame` are dropped."""
    return _with_position(sample_data.where(F.col("is_key_frame")), KEYFRAME_COLUMNS)


def with_valid_flag(annotations: DataFrame) -> DataFrame:
    """Add `valid_flag`: a lidar or radar point confirms the box (SQL null logic)."""
    return annotations.withColumn("valid_flag", annotation_valid())


def calibration_channels(calibrated_sensor: DataFrame, sensor: DataFrame) -> DataFrame:
    """`calibrated_sensor_token -> (channel, modality)` through the sensor table.

    A calibration naming an unknown sensor keeps null channel and modality,
    with `_sensor_known` false so callers can decide to fail.  The sensor table
    has a fixed size, a row per channel, and is always broadcast.
    """
    sensors = F.broadcast(
        sensor.select(F.col("token").alias("sensor_token"), "channel", "modality", F.lit(True).alias("_sensor_known")))
    return calibrated_sensor.select(F.col("token").alias("calibrated_sensor_token"), "sensor_token").join(
        sensors, "sensor_token", "left"
    ).select(
        "calibrated_sensor_token", "channel", "modality",
        F.coalesce("_sensor_known", F.lit(False)).alias("_sensor_known"),
        F.lit(True).alias("_calibration_known"),
    )


def attach_channels(records: DataFrame, calibrated_sensor: DataFrame, sensor: DataFrame) -> DataFrame:
    """Left-join sensor records to their channel and modality; adds `_channel_known`.

    A recording has a calibration for each of its sensors and hundreds of
    records for each calibration, so the calibrations are always broadcast.
    """
    calib = F.broadcast(calibration_channels(calibrated_sensor, sensor))
    joined = records.join(calib, "calibrated_sensor_token", "left")
    return joined.withColumn(
        "_channel_known", F.coalesce(F.col("_calibration_known") & F.col("_sensor_known"), F.lit(False))
    ).drop("_calibration_known", "_sensor_known")


def flatten_sensor_data(
    sample_data: DataFrame,
    calibrated_sensor: DataFrame,
    sensor: DataFrame,
) -> DataFrame:
    """Stored sensor records: key frames only, with channel and modality of their sensor.

    A key frame whose calibration or sensor is unknown fails the job; sweeps
    are dropped before the lookup, so their references are never checked.
    """
    keyframes = keyframe_filter(sample_data)
    joined = attach_channels(keyframes, calibrated_sensor, sensor)
    checked = joined.withColumn(
        "_check", fail_unmatched(F.col("_channel_known"), "key frame names an unknown calibration or sensor")
    )
    names = column_names(STORED_SCHEMAS["sensor_data"])
    # The check column is consumed by a filter so the optimizer cannot prune it away.
    return _with_position(checked.where(F.col("_check").isNull()), names)


def attach_categories(annotations: DataFrame, object_instance: DataFrame, category: DataFrame) -> DataFrame:
    """Left-join annotations to their category name (exact stored text); adds `_category_known`.

    The category table has a fixed size and is always broadcast; how the
    objects are joined is left to Spark, which knows their size in bytes as
    long as they haven't been joined to anything.
    """
    categories = F.broadcast(
        category.select(F.col("token").alias("category_token"), F.col("name").alias("category_name"),
                        F.lit(True).alias("_cat_known")))
    instances = object_instance.select(F.col("token").alias("instance_token"), "category_token",
                                       F.lit(True).alias("_inst_known"))
    joined = annotations.join(instances, "instance_token", "left").join(categories, "category_token", "left").drop("category_token")
    return joined.withColumn(
        "_category_known", F.coalesce(F.col("_inst_known") & F.col("_cat_known"), F.lit(False))
    ).drop("_inst_known", "_cat_known")


def flatten_annotations(
    sample_annotation: DataFrame,
    object_instance: DataFrame,
    category: DataFrame,
) -> DataFrame:
    """Stored annotations: each labelled object with its category name and validity flag.

    An annotation whose instance or category is unknown fails the job.
    """
    joined = attach_categories(sample_annotation, object_instance, category)
    checked = with_valid_flag(joined).withColumn(
        "_check", fail_unmatched(F.col("_category_known"), "annotation names an unknown instance or category")
    )
    names = column_names(STORED_SCHEMAS["annotations"])
    return _with_position(checked.where(F.col("_check").isNull()), names)
