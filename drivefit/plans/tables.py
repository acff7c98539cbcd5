"""The fleet's metadata as DataFrames: raw tables, current rows and enriched records."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from drivefit.config import DEFAULT_CONFIG, ReadinessConfig
from drivefit.functions.scalar import annotation_ghost, annotation_valid
from drivefit.operators.current import latest_rows
from drivefit.operators.flatten import attach_categories, attach_channels
from drivefit.schemas import RAW_SCHEMAS
from drivefit.sources.raw import POSITION_COLUMNS, read_raw, table_path

# Tables whose tokens are unique by construction (fixed or clean dimension tables).
UNIQUE_TABLES = ("calibrated_sensor", "sensor", "object_instance", "category")

# Tables of later deliveries: the columns of the table they add to, and `load_no`.
DELIVERIES = {
    "scene": "reload_scene", "scene_sample": "reload_sample", "sample_data": "reload_sample_data",
    "sample_annotation": "reload_annotation",
}


# Names under which raw tables are published, where they differ.
PUBLISHED = {"scene_sample": "sample", "object_instance": "instance"}


def later_deliveries(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows of a raw table that came after the first load, with the `load_no` of their delivery."""
    schema = StructType([*RAW_SCHEMAS[table].fields, StructField("load_no", LongType())])
    return read_raw(spark, table_path(root, DELIVERIES[table]), table, schema=schema)


def with_deliveries(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A raw table followed by its later deliveries in order of `load_no`; the order is in the position columns."""
    first = read_raw(spark, table_path(root, table), table).withColumn("load_no", F.lit(0).cast("long"))
    place = F.concat(F.lpad(F.col("load_no").cast("string"), 19, "0"), F.lit(" "), F.col("_src_file"))
    return first.unionByName(later_deliveries(spark, root, table)).withColumn("_src_file", place).drop("load_no")


def load_number() -> Column:
    """Of rows of `with_deliveries`: the delivery they came with, 0 for the first load."""
    return F.substring("_src_file", 1, 19).cast("long")


class Fleet:
    """Lazily built DataFrames over one folder of raw tables.

    Nothing here runs a job, and a table is opened only when a query needs it.
    Each property builds its plan once per instance, so a query that needs the
    same input twice shares one plan (and Spark reuses the shuffle behind it).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        config: ReadinessConfig = DEFAULT_CONFIG,
        paths: dict[str, str] | None = None,
        strict: bool = False,
        frames: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.config = config
        self.paths = paths or {}
        self.strict = strict
        # Raw tables supplied as DataFrames (with position columns) instead of paths.
        self._raw: dict[str, DataFrame] = dict(frames or {})
        self._current: dict[str, DataFrame] = {}
        # Derived plans (dimensions, scores) built once per Fleet.
        self.plans: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame], config: ReadinessConfig = DEFAULT_CONFIG) -> "Fleet":
        """A fleet over raw tables already loaded as DataFrames carrying `_src_file` and `_src_row`."""
        return cls(spark, "", config=config, frames=frames)

    @classmethod
    def published(cls, spark: SparkSession, root: str, version: str, config: ReadinessConfig = DEFAULT_CONFIG) -> "Fleet":
        """A fleet over a dataset in its published form: JSON arrays in `<root>/<version>/<table>.json`, files or folders."""
        paths = {table: f"{root}/{version}/{PUBLISHED.get(table, table)}.json" for table in RAW_SCHEMAS}
        return cls(spark, root, fmt="json_array", config=config, paths=paths)

    @classmethod
    def with_deliveries(cls, spark: SparkSession, root: str, config: ReadinessConfig = DEFAULT_CONFIG) -> "Fleet":
        """A fleet over the first load of a folder and all later deliveries."""
        frames = {t: with_deliveries(spark, root, t) if t in DELIVERIES else read_raw(spark, table_path(root, t), t) for t in RAW_SCHEMAS}
        return cls.from_frames(spark, frames, config)

    @classmethod
    def delivery(cls, spark: SparkSession, root: str, number: int, config: ReadinessConfig = DEFAULT_CONFIG) -> "Fleet":
        """A fleet over a single delivery, 0 being the first load."""
        frames = {t: later_deliveries(spark, root, t).where(F.col("load_no") == number).drop("load_no") for t in DELIVERIES if number}
        return cls(spark, root, config=config, frames=frames)

    def path(self, table: str) -> str:
        return self.paths.get(table) or table_path(self.root, table, self.fmt if self.fmt == "parquet" else "json")

    def raw(self, table: str) -> DataFrame:
        """All rows of a raw table, with file-order position columns."""
        if table not in self._raw:
            self._raw[table] = read_raw(self.spark, self.path(table), table, self.fmt, strict=self.strict)
        return self._raw[table]

    def current(self, table: str) -> DataFrame:
        """One row per token: the last export in file order."""
        if table not in self._current:
            if table in UNIQUE_TABLES:
                self._current[table] = self.raw(table).drop(*POSITION_COLUMNS)
            else:
                self._current[table] = latest_rows(self.raw(table))
        return self._current[table]

    @cached_property
    def samples(self) -> DataFrame:
        """Current samples: token, scene_token, timestamp, prev, next."""
        return self.current("scene_sample")

    @cached_property
    def sample_scene(self) -> DataFrame:
        """`sample_token -> scene_token` of current samples."""
        return self.samples.select(F.col("token").alias("sample_token"), "scene_token")

    @cached_property
    def scenes(self) -> DataFrame:
        return self.current("scene")

    @cached_property
    def current_sensor_records(self) -> DataFrame:
        """Current sample_data rows of every kind (last export per token)."""
        return self.current("sample_data")

    @cached_property
    def key_frames(self) -> DataFrame:
        """Current key frames: per token the last key-frame row, with channel and modality.

        Columns: token, sample_token, calibrated_sensor_token, timestamp,
        channel, modality.  Channel and modality are null when the
        calibration or its sensor is unknown.
        """
        kf = self.raw("sample_data").where(F.col("is_key_frame")).select(
            "token", "sample_token", "calibrated_sensor_token", "timestamp", *POSITION_COLUMNS
        )
        current = latest_rows(kf)
        return attach_channels(current, self.raw("calibrated_sensor"), self.raw("sensor")).drop("_channel_known")

    @cached_property
    def flagged_annotations(self) -> DataFrame:
        """Current annotations with valid and ghost flags.

        Columns: token, sample_token, instance_token, num_lidar_pts,
        num_radar_pts, valid, ghost.
        """
        ann = self.current("sample_annotation").select(
            "token", "sample_token", "instance_token", "num_lidar_pts", "num_radar_pts"
        )
        return ann.withColumn("valid", annotation_valid()).withColumn("ghost", annotation_ghost())

    @cached_property
    def annotations(self) -> DataFrame:
        """`flagged_annotations` with the category_name of each labelled object."""
        return attach_categories(
            self.flagged_annotations, self.raw("object_instance"), self.raw("category")
        ).drop("_category_known")
