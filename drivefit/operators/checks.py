"""Data-quality checks: frame completeness, sensor sync and annotation validity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefit.config import DEFAULT_CONFIG, ReadinessConfig
from drivefit.functions.scalar import annotation_ghost, annotation_valid, count_true, us_to_ms


def sample_spreads(key_frames: DataFrame, modalities: Sequence[str] | None) -> DataFrame:
    """Per sample, the spread (max - min, microseconds) of its key-frame timestamps.

    Only key frames of `modalities` count (all of them when None).  A sample
    with one such record has spread 0; a sample with none gives no row.  The
    sample need not exist.  Columns: sample_token, spread_us.
    """
    kf = key_frames if modalities is None else key_frames.where(F.col("modality").isin(list(modalities)))
    return kf.groupBy("sample_token").agg(
        (F.max("timestamp") - F.min("timestamp")).alias("spread_us")
    )


def timestamp_alignment(
    key_frames: DataFrame,
    config: ReadinessConfig = DEFAULT_CONFIG,
    modalities: Sequence[str] | None = None,
    threshold_ms: float | None = None,
) -> DataFrame:
    """Per sample, the timestamp spread of its key frames and whether it is within the threshold.

    Defaults to the camera-lidar check against 60 ms; an empty `modalities`
    with an explicit threshold gives the retired all-sensor check.
    """
    mods = config.sync_modalities if modalities is None else modalities
    limit = config.sync_threshold_ms if threshold_ms is None else threshold_ms
    spreads = sample_spreads(key_frames, mods or None)
    delta = us_to_ms(F.col("spread_us"))
    return spreads.select(
        "sample_token",
        delta.alias("sync_delta_ms"),
        (delta <= F.lit(float(limit))).alias("within_threshold"),
    )


def sync_by_scene(alignment: DataFrame, sample_scene: DataFrame) -> DataFrame:
    """Attach each per-sample sync result to the scene of its current sample (null if none)."""
    return alignment.join(sample_scene, "sample_token", "left").select(
        "sample_token", "scene_token", "sync_delta_ms", "within_threshold"
    )


def frame_completeness(scenes: DataFrame, samples: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per scene with samples: declared sample count against the count expected at the nominal rate.

    `actual_samples` is the declared `nbr_samples` (not a row count);
    `expected_samples` is the duration times the capture rate, unrounded.
    """
    span = samples.groupBy("scene_token").agg(
        F.min("timestamp").alias("t_min"), F.max("timestamp").alias("t_max")
    )
    declared = scenes.select(F.col("token").alias("scene_token"), "nbr_samples")
    duration = (F.col("t_max") - F.col("t_min")).cast("double") / F.lit(1_000_000.0)
    return span.join(declared, "scene_token", "inner").select(
        "scene_token",
        F.col("nbr_samples").alias("actual_samples"),
        (duration * F.lit(float(config.capture_rate_hz))).alias("expected_samples"),
        duration.alias("duration_seconds"),
    )


def annotation_counts_by_scene(annotations: DataFrame, sample_scene: DataFrame) -> DataFrame:
    """Per scene: annotation total, valid and ghost counts and the distinct category count.

    Annotations are first reduced to one row per sample (counts plus the set
    of category names, bounded by the category table), then rolled up to the
    scene, so the fact table never meets the sample table row by row.
    """
    per_sample = annotations.groupBy("sample_token").agg(
        F.count(F.lit(1)).alias("total"),
        count_true(F.col("valid")).alias("valid_n"),
        count_true(F.col("ghost")).alias("ghost_n"),
        F.collect_set("category_name").alias("categories"),
    )
    return roll_up_to_scene(
        per_sample.join(sample_scene, "sample_token", "inner"),
        set_column="categories",
        sums=("total", "valid_n", "ghost_n"),
        distinct_name="category_count",
    )


def annotation_flags_by_scene(annotations: DataFrame, sample_scene: DataFrame) -> DataFrame:
    """Per scene: annotation total and valid and ghost counts, reduced to one row per sample before the join."""
    per_sample = annotations.groupBy("sample_token").agg(
        F.count(F.lit(1)).alias("total"), count_true(F.col("valid")).alias("valid_n"), count_true(F.col("ghost")).alias("ghost_n"))
    return per_sample.join(sample_scene, "sample_token").groupBy("scene_token").agg(
        *[F.sum(name).alias(name) for name in ("total", "valid_n", "ghost_n")])


def roll_up_to_scene(
    per_sample: DataFrame, set_column: str, sums: Sequence[str], distinct_name: str, counts: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-sample rows to the scene: sum `sums`, count non-null `counts`, union the sets.

    The per-sample set is exploded so the union is a bounded `collect_set`
    with map-side partial aggregation; each sample's scalar values are taken
    only from its first exploded row.
    """
    scalars = list(dict.fromkeys([*sums, *counts]))
    exploded = per_sample.select(
        "scene_token", *scalars, F.posexplode_outer(set_column).alias("_pos", "_member")
    )
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    aggs = [F.sum(F.when(first, F.col(c))).alias(c) for c in sums]
    aggs += [F.count(F.when(first, F.col(c))).alias(f"{c}_count") for c in counts]
    aggs.append(F.size(F.collect_set("_member")).alias(distinct_name))
    return exploded.groupBy("scene_token").agg(*aggs)


def annotation_validity(annotations: DataFrame, sample_scene: DataFrame) -> DataFrame:
    """Per scene with annotations: total, valid and ghost counts and the ghost ratio."""
    counts = annotation_flags_by_scene(annotations, sample_scene)
    return counts.select(
        "scene_token",
        F.col("total").alias("total_annotations"),
        F.col("valid_n").alias("valid_annotations"),
        F.col("ghost_n").alias("ghost_annotations"),
        (F.col("ghost_n") / F.col("total")).alias("ghost_ratio"),
    )


def channel_counts(key_frames: DataFrame, samples: DataFrame) -> DataFrame:
    """Key-frame records per channel, beside the number of current samples."""
    per_channel = key_frames.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.first("modality", ignorenulls=True).alias("modality"), F.count(F.lit(1)).alias("key_frames")
    )
    total = samples.agg(F.count(F.lit(1))).scalar()
    return per_channel.select("channel", "modality", "key_frames", total.cast("bigint").alias("samples_total"))


def sync_delta_profile(key_frames: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Min, mean and max per-sample spread, for camera-lidar and for all sensors.

    The mean is the integer sum of spreads divided by their number, so it
    does not depend on partitioning.  Both scopes come from one grouping of
    the key frames.
    """
    cl = F.col("modality").isin(list(config.sync_modalities))
    per_sample = key_frames.groupBy("sample_token").agg(
        (F.max(F.when(cl, F.col("timestamp"))) - F.min(F.when(cl, F.col("timestamp")))).alias("cl"),
        (F.max("timestamp") - F.min("timestamp")).alias("all_"),
    )

    def stats(col: str):
        c = F.col(col)
        return [
            F.count(c).alias(f"{col}_n"), F.min(c).alias(f"{col}_min"),
            F.sum(c).alias(f"{col}_sum"), F.max(c).alias(f"{col}_max"),
        ]

    totals = per_sample.agg(*stats("cl"), *stats("all_"))

    def scope(name: str, col: str):
        n = F.col(f"{col}_n")
        return F.struct(
            F.lit(name).alias("scope"),
            n.alias("samples"),
            us_to_ms(F.col(f"{col}_min")).alias("min_delta_ms"),
            F.when(n > 0, F.col(f"{col}_sum") / n / F.lit(1000.0)).alias("mean_delta_ms"),
            us_to_ms(F.col(f"{col}_max")).alias("max_delta_ms"),
        )

    return totals.select(F.explode(F.array(scope("camera_lidar", "cl"), scope("all_sensors", "all_"))).alias("r")).select("r.*")


def annotation_flags(annotations: DataFrame) -> DataFrame:
    """Add `valid` and `ghost` flags to raw or stored annotations."""
    return annotations.withColumn("valid", annotation_valid()).withColumn("ghost", annotation_ghost())
