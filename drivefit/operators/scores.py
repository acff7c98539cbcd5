"""The five readiness dimensions (D1-D5) and the composite Data Readiness Score.

Formulas are evaluated in doubles in a fixed order of operations, which
decides how ties round:

    D1 = (distinct channels / expected channels) * 100            (no cap)
    D2 = min((declared samples / expected samples) * 100, 100)    (null at zero duration)
    D3 = min(max(0, 1 - mean spread ms / threshold) * 100, 100)   (mean before clamp)
    D4 = (valid / total) * (1 - ghost / total) * 100
    D5 = min((distinct categories / taxonomy size) * 100, 100)
    DRS = D1*w1 + D2*w2 + D3*w3 + D4*w4 + D5*w5                    (left to right)

Means are integer sums divided by counts, so results do not depend on how
rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivefit.config import DEFAULT_CONFIG, DIMENSIONS, ReadinessConfig
from drivefit.functions.scalar import readiness_band, round1
from drivefit.operators.checks import annotation_counts_by_scene, annotation_flags_by_scene, frame_completeness, roll_up_to_scene

SCORE_COLUMNS = ["scene_token"] + [c for _, c in DIMENSIONS] + ["drs_score"]


def sensor_counts_by_scene(
    key_frames: DataFrame, sample_scene: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per scene with key frames: distinct channels and the sum and count of camera-lidar spreads.

    Key frames are reduced to one row per sample first (spread plus the set
    of channels, bounded by the sensor table), then joined to the sample's
    scene and rolled up.  Columns: scene_token, channel_count, spread_us,
    spread_us_count.
    """
    cl = F.col("modality").isin(list(config.sync_modalities))
    ts = F.col("timestamp")
    per_sample = key_frames.groupBy("sample_token").agg(
        (F.max(F.when(cl, ts)) - F.min(F.when(cl, ts))).alias("spread_us"),
        F.collect_set("channel").alias("channels"),
    )
    return roll_up_to_scene(
        per_sample.join(sample_scene, "sample_token", "inner"),
        set_column="channels",
        sums=("spread_us",),
        counts=("spread_us",),
        distinct_name="channel_count",
    )


def d1_expr(channel_count: Column, config: ReadinessConfig = DEFAULT_CONFIG) -> Column:
    return channel_count / F.lit(float(config.expected_channels)) * F.lit(100.0)


def d3_expr(spread_sum: Column, spread_n: Column, threshold_ms: float) -> Column:
    mean_ms = spread_sum / spread_n / F.lit(1000.0)
    raw = F.greatest(F.lit(0.0), F.lit(1.0) - mean_ms / F.lit(float(threshold_ms))) * F.lit(100.0)
    return F.when(spread_n > 0, F.least(raw, F.lit(100.0)))


def d4_expr(total: Column, valid: Column, ghost: Column) -> Column:
    return valid / total * (F.lit(1.0) - ghost / total) * F.lit(100.0)


def d5_expr(category_count: Column, config: ReadinessConfig = DEFAULT_CONFIG) -> Column:
    return F.least(category_count / F.lit(float(config.total_categories)) * F.lit(100.0), F.lit(100.0))


def d2_expr(declared: Column, expected: Column) -> Column:
    return F.when(expected > 0, F.least(declared / expected * F.lit(100.0), F.lit(100.0)))


def d1_sensor_coverage(key_frames, sample_scene, config=DEFAULT_CONFIG) -> DataFrame:
    s = sensor_counts_by_scene(key_frames, sample_scene, config)
    return s.select("scene_token", d1_expr(F.col("channel_count"), config).alias("d1_sensor_coverage"))


def d2_frame_completeness(scenes, samples, config=DEFAULT_CONFIG) -> DataFrame:
    return frame_completeness(scenes, samples, config).select(
        "scene_token", d2_expr(F.col("actual_samples"), F.col("expected_samples")).alias("d2_frame_completeness"))


def d4_annotation_validity(annotations, sample_scene) -> DataFrame:
    c = annotation_flags_by_scene(annotations, sample_scene)
    return c.select("scene_token", d4_expr(F.col("total"), F.col("valid_n"), F.col("ghost_n")).alias("d4_annotation_validity"))


def d5_scene_diversity(annotations, sample_scene, config=DEFAULT_CONFIG) -> DataFrame:
    c = annotation_counts_by_scene(annotations, sample_scene)
    return c.select("scene_token", d5_expr(F.col("category_count"), config).alias("d5_scene_diversity"))


def unrounded_dimensions(
    key_frames: DataFrame,
    samples: DataFrame,
    scenes: DataFrame,
    annotations: DataFrame,
    config: ReadinessConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """D1-D5 per scored scene, unrounded, missing or null dimensions as 0.

    A scene is scored when it has a key frame (D1 decides).  Each fact table
    is reduced per sample and per scene before the per-scene results meet, so
    sensor records and annotations are never joined row by row.
    """
    measures = scene_measures(key_frames, samples, scenes, annotations, config)
    return measures.select("scene_token", *[d.alias(f"d{i}") for i, d in enumerate(dimension_exprs(config), start=1)])


def scene_measures(key_frames: DataFrame, samples: DataFrame, scenes: DataFrame, annotations: DataFrame,
                   config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """What was counted in every scene with a key frame; thresholds and rates come in only afterwards."""
    sample_scene = samples.select(F.col("token").alias("sample_token"), "scene_token")
    frames = frame_completeness(scenes, samples, config).select("scene_token", "actual_samples", "duration_seconds")
    return (
        sensor_counts_by_scene(key_frames, sample_scene, config)
        .join(frames, "scene_token", "left")
        .join(annotation_counts_by_scene(annotations, sample_scene), "scene_token", "left")
    )


def dimension_exprs(config: ReadinessConfig = DEFAULT_CONFIG) -> list[Column]:
    """D1-D5 over the columns of `scene_measures`, a missing or null dimension as 0."""
    expected = F.col("duration_seconds") * F.lit(float(config.capture_rate_hz))
    dimensions = (
        d1_expr(F.col("channel_count"), config),
        d2_expr(F.col("actual_samples"), expected),
        d3_expr(F.col("spread_us"), F.col("spread_us_count"), config.sync_threshold_ms),
        d4_expr(F.col("total"), F.col("valid_n"), F.col("ghost_n")),
        F.when(F.col("category_count").isNotNull(), d5_expr(F.col("category_count"), config)),
    )
    return [F.coalesce(d, F.lit(0.0)) for d in dimensions]


def weighted_sum(weights, dimensions: Sequence[Column] | None = None) -> Column:
    """D1*w1 + D2*w2 + ... summed left to right in doubles; the dimensions are columns d1..d5 unless given."""
    total = None
    for d, w in zip(dimensions or [F.col(f"d{i}") for i in range(1, 6)], weights):
        term = d * F.lit(float(w))
        total = term if total is None else total + term
    return total


def settings_comparison(measures: DataFrame, settings: Mapping[str, ReadinessConfig]) -> DataFrame:
    """Score and band of every scene under each named setting, and their change from the first one.

    The facts are counted once (`scene_measures`); a setting only changes the
    arithmetic on those counts.
    """
    scored = measures.select("scene_token", *[
        round1(weighted_sum(config.weights, dimension_exprs(config))).alias(f"s{k}") for k, config in enumerate(settings.values())])
    each = F.array(*[
        F.struct(
            F.lit(name).alias("setting"), F.col(f"s{k}").alias("drs_score"),
            readiness_band(f"s{k}", config).alias("readiness_band"),
            (round1(F.col(f"s{k}") - F.col("s0")) + F.lit(0.0)).alias("drs_change"),  # + 0.0 turns -0.0 into 0.0
            (readiness_band(f"s{k}", config) != readiness_band("s0", next(iter(settings.values())))).alias("band_changed"))
        for k, (name, config) in enumerate(settings.items())])
    return scored.select("scene_token", F.explode(each).alias("_s")).select(
        "_s.setting", "scene_token", "_s.drs_score", "_s.readiness_band", "_s.drs_change", "_s.band_changed")


def drs(dimensions: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Round the five dimensions and the weighted composite to one decimal."""
    return dimensions.select(
        "scene_token",
        *[round1(F.col(f"d{i}")).alias(name) for i, (_, name) in enumerate(DIMENSIONS, start=1)],
        round1(weighted_sum(config.weights)).alias("drs_score"),
    )


def drs_weighted(dimensions: DataFrame, weights) -> DataFrame:
    """Composite score with caller-supplied weights."""
    return dimensions.select("scene_token", round1(weighted_sum(weights)).alias("drs_score"))


def d3_per_sample_clamp(spreads_with_scene: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """D3 as documented: clamp each sample's alignment at 0 first, then average per scene.

    Integer form: sum(max(0, threshold_us - spread_us)) / n / threshold_us * 100.
    """
    t = config.sync_threshold_us
    clipped = F.greatest(F.lit(0), F.lit(t) - F.col("spread_us"))
    return spreads_with_scene.groupBy("scene_token").agg(
        (F.sum(clipped) / F.count(F.lit(1)) / F.lit(float(t)) * F.lit(100.0)).alias("d3_per_sample")
    )


def d3_from_spreads(spreads_with_scene: DataFrame, threshold_ms: float, name: str) -> DataFrame:
    """Mean spread per scene mapped to 0-100 against `threshold_ms`, averaged before clamping."""
    agg = spreads_with_scene.groupBy("scene_token").agg(
        F.sum("spread_us").alias("s"), F.count(F.lit(1)).alias("n")
    )
    return agg.select("scene_token", d3_expr(F.col("s"), F.col("n"), threshold_ms).alias(name))
