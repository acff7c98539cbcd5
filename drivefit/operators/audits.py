"""Audits of the raw export: row counts, repeats, dangling references, sample headers and gaps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivefit.sources.raw import POSITION_COLUMNS

# Every token reference between the raw tables: (child table, child column, parent table).
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("sample_data", "sample_token", "scene_sample"),
    ("sample_data", "calibrated_sensor_token", "calibrated_sensor"),
    ("scene_sample", "scene_token", "scene"),
    ("scene_sample", "prev", "scene_sample"),
    ("scene_sample", "next", "scene_sample"),
    ("scene", "first_sample_token", "scene_sample"),
    ("scene", "last_sample_token", "scene_sample"),
    ("sample_annotation", "sample_token", "scene_sample"),
    ("sample_annotation", "instance_token", "object_instance"),
    ("object_instance", "category_token", "category"),
    ("object_instance", "first_annotation_token", "sample_annotation"),
    ("object_instance", "last_annotation_token", "sample_annotation"),
    ("calibrated_sensor", "sensor_token", "sensor"),
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def raw_table_scan(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows read per raw table, repeats, late and superseded rows included."""
    return _union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in raw.items()
    ])


def repeated_tokens(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct tokens, exact repeated rows and tokens exported with different contents.

    Whole rows are compared on every column (lists by their elements, nulls
    equal).  Only the token and a SHA-256 of the row are shuffled.  Identical
    rows are first collapsed with their multiplicity, with map-side partial
    aggregation, so a row repeated many times costs one shuffled row per task.
    """
    frames = []
    for name, df in raw.items():
        cols = [c for c in df.columns if c not in POSITION_COLUMNS]
        content = F.unhex(F.sha2(F.to_json(F.struct(*cols)), 256)).alias("_content")
        distinct_rows = df.select("token", content).groupBy("token", "_content").agg(F.count(F.lit(1)).alias("_copies"))
        per_token = distinct_rows.groupBy("token").agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
        )
        frames.append(per_token.agg(
            F.sum("_rows").alias("row_count"),
            F.count("token").alias("distinct_tokens"),
            F.sum("_versions").alias("_distinct_rows"),
            F.count(F.when(F.col("_versions") >= 2, F.col("token"))).alias("conflicting_tokens"),
        ).select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
            F.col("distinct_tokens").cast("bigint").alias("distinct_tokens"),
            (F.coalesce(F.col("row_count"), F.lit(0)) - F.coalesce(F.col("_distinct_rows"), F.lit(0))).cast("bigint").alias("exact_repeats"),
            F.col("conflicting_tokens").cast("bigint").alias("conflicting_tokens"),
        ))
    return _union_all(frames)


def dangling_references(current: Mapping[str, DataFrame], raw: Mapping[str, DataFrame]) -> DataFrame:
    """For every token reference, current child rows whose non-empty value names no current parent row.

    Each child table is read once, its references one below the other.  Child
    values are first collapsed to distinct values with their counts, so a value
    shared by a large share of rows (a hot calibration) is one row in the anti
    join.  Every token of a raw table has a current row, so parents are looked
    up in the raw tables.
    """
    children = []
    for child in dict.fromkeys(child for child, _, _ in REFERENCES):
        rows = current[child]
        key_frame = F.coalesce(F.col("is_key_frame"), F.lit(False)) if "is_key_frame" in rows.columns else F.lit(False)
        named = F.array(*[F.struct(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"),
                                   F.col(column).alias("token")) for c, column, parent in REFERENCES if c == child])
        children.append(rows.select(key_frame.alias("_key_frame"), F.explode(named).alias("_r")).select("_r.*", "_key_frame"))
    references = ["child_table", "child_column", "parent_table"]
    values = _union_all(children).where("token <> ''").groupBy(*references, "token").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_key_frame").alias("key_frames"))
    parents = _union_all([raw[parent].select(F.lit(parent).alias("parent_table"), "token") for parent in dict.fromkeys(p for _, _, p in REFERENCES)])
    missing = values.join(parents, ["parent_table", "token"], "left_anti").groupBy(*references).agg(
        F.sum("n").alias("n"), F.sum("key_frames").alias("key_frames"))
    every = missing.sparkSession.createDataFrame(REFERENCES, ", ".join(f"{name} STRING" for name in references))
    return every.join(missing, references, "left").select(
        *references, F.coalesce("n", F.lit(0)).alias("dangling_rows"), F.coalesce("key_frames", F.lit(0)).alias("dangling_key_frames"))


def declared_vs_actual_samples(scenes: DataFrame, samples: DataFrame) -> DataFrame:
    """Per current scene: declared sample count, sample rows present, and their difference."""
    present = samples.groupBy("scene_token").agg(F.count(F.lit(1)).alias("present_samples"))
    joined = scenes.select(F.col("token").alias("scene_token"), F.col("nbr_samples").alias("declared_samples")).join(
        present, "scene_token", "left"
    )
    n = F.coalesce(F.col("present_samples"), F.lit(0)).cast("bigint")
    return joined.select(
        "scene_token", "declared_samples", n.alias("present_samples"),
        (F.col("declared_samples").cast("bigint") - n).alias("difference"),
    )


def sample_gaps(samples: DataFrame, long_gap_us: int, bucket_us: int = 60_000_000) -> DataFrame:
    """Per scene with two or more samples: longest gap between consecutive samples and the long gaps.

    Consecutive gaps need time order, but ordering a whole scene in one task
    would put a very long scene on one executor.  Instead equal timestamps
    are collapsed (they only add gaps of 0), gaps are taken inside fixed time
    buckets, and the gap between neighbouring non-empty buckets is added from
    the bucket ends.
    """
    stamps = samples.groupBy("scene_token", "timestamp").agg(F.count(F.lit(1)).alias("_copies"))
    stamps = stamps.withColumn("_bucket", F.floor(F.col("timestamp") / F.lit(bucket_us)))
    inner = Window.partitionBy("scene_token", "_bucket").orderBy("timestamp")
    gaps = stamps.withColumn("_gap", F.col("timestamp") - F.lag("timestamp").over(inner))
    buckets = gaps.groupBy("scene_token", "_bucket").agg(
        F.sum("_copies").alias("_rows"),
        F.max("_gap").alias("_max_gap"),
        F.count(F.when(F.col("_gap") > F.lit(long_gap_us), F.lit(1))).alias("_long"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    across = Window.partitionBy("scene_token").orderBy("_bucket")
    linked = buckets.withColumn("_cross", F.col("_first") - F.lag("_last").over(across))
    per_scene = linked.groupBy("scene_token").agg(
        F.sum("_rows").alias("samples"),
        F.greatest(F.max("_max_gap"), F.max("_cross")).alias("_max"),
        (F.sum("_long") + F.count(F.when(F.col("_cross") > F.lit(long_gap_us), F.lit(1)))).alias("long_gaps"),
    )
    return per_scene.where(F.col("samples") >= 2).select(
        "scene_token",
        F.col("samples").cast("bigint").alias("samples"),
        (F.coalesce(F.col("_max"), F.lit(0)).cast("double") / F.lit(1000.0)).alias("max_gap_ms"),
        F.col("long_gaps").cast("bigint").alias("long_gaps"),
    )


def unscored_scenes(
    scenes: DataFrame, samples: DataFrame, key_frames: DataFrame, sensor_records: DataFrame
) -> DataFrame:
    """Scenes (with a scene row or named by samples) that no key frame reaches, so they get no score.

    Columns: scene_token, has_scene_row, sample_rows (current samples) and
    sweep_rows (current non-key-frame records naming its samples).
    """
    sample_scene = samples.select(F.col("token").alias("sample_token"), "scene_token")
    per_scene_samples = samples.groupBy("scene_token").agg(F.count(F.lit(1)).alias("sample_rows"))
    with_row = scenes.select(F.col("token").alias("scene_token"), F.lit(True).alias("has_scene_row")).distinct()
    candidates = with_row.join(per_scene_samples, "scene_token", "full_outer")
    reached = key_frames.select("sample_token").distinct().join(sample_scene, "sample_token", "inner").select(
        "scene_token"
    ).distinct()
    sweeps = (
        sensor_records.where(~F.coalesce(F.col("is_key_frame"), F.lit(False)))
        .groupBy("sample_token").agg(F.count(F.lit(1)).alias("_n"))
        .join(sample_scene, "sample_token", "inner")
        .groupBy("scene_token").agg(F.sum("_n").alias("sweep_rows"))
    )
    unscored = candidates.join(reached, "scene_token", "left_anti").join(sweeps, "scene_token", "left")
    return unscored.select(
        "scene_token",
        F.coalesce(F.col("has_scene_row"), F.lit(False)).alias("has_scene_row"),
        F.coalesce(F.col("sample_rows"), F.lit(0)).cast("bigint").alias("sample_rows"),
        F.coalesce(F.col("sweep_rows"), F.lit(0)).cast("bigint").alias("sweep_rows"),
    )
