"""Declared schemas of the raw metadata tables and of the four stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

S, I, L, B = StringType(), IntegerType(), LongType(), BooleanType()
DOUBLES = ArrayType(DoubleType())
STRINGS = ArrayType(StringType())


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw tables as exported by the recording fleet.  Every key is an opaque string
# token; every time is integer microseconds since the epoch.
RAW_SCHEMAS: dict[str, StructType] = {
    "scene": _schema(
        ("token", S), ("name", S), ("description", S), ("nbr_samples", I), ("log_token", S),
        ("first_sample_token", S), ("last_sample_token", S),
    ),
    "scene_sample": _schema(
        ("token", S), ("scene_token", S), ("timestamp", L), ("prev", S), ("next", S),
    ),
    "sample_data": _schema(
        ("token", S), ("sample_token", S), ("calibrated_sensor_token", S), ("timestamp", L),
        ("is_key_frame", B), ("ego_pose_token", S), ("filename", S), ("fileformat", S),
        ("width", I), ("height", I),
    ),
    "calibrated_sensor": _schema(
        ("token", S), ("sensor_token", S), ("translation", DOUBLES), ("rotation", DOUBLES),
        ("camera_intrinsic", DOUBLES),
    ),
    "sensor": _schema(("token", S), ("channel", S), ("modality", S)),
    "sample_annotation": _schema(
        ("token", S), ("sample_token", S), ("instance_token", S), ("visibility_token", S),
        ("attribute_tokens", STRINGS), ("num_lidar_pts", I), ("num_radar_pts", I),
    ),
    "object_instance": _schema(
        ("token", S), ("category_token", S), ("nbr_annotations", I),
        ("first_annotation_token", S), ("last_annotation_token", S),
    ),
    "category": _schema(("token", S), ("name", S), ("description", S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The four stored (flattened) tables the scoring jobs read.
STORED_SCHEMAS: dict[str, StructType] = {
    "scenes": RAW_SCHEMAS["scene"],
    "samples": RAW_SCHEMAS["scene_sample"],
    "sensor_data": _schema(
        ("token", S), ("sample_token", S), ("channel", S), ("modality", S), ("timestamp", L),
        ("is_key_frame", B), ("ego_pose_token", S), ("filename", S),
    ),
    "annotations": _schema(
        ("token", S), ("sample_token", S), ("instance_token", S), ("category_name", S),
        ("num_lidar_pts", I), ("num_radar_pts", I), ("valid_flag", B), ("visibility_token", S),
    ),
}

STORED_TABLES: tuple[str, ...] = tuple(STORED_SCHEMAS)


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
