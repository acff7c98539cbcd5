"""Report views over the scored scenes: ranking, bands, leaderboard and summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivefit.config import DEFAULT_CONFIG, DIMENSIONS, ReadinessConfig
from drivefit.functions.scalar import readiness_band, round1
from drivefit.session import work_folder



def rank_order() -> list[Column]:
    """Best score first; equal scores by scene token."""
    return [F.col("drs_score").desc(), F.col("scene_token").asc()]


def with_positions(df: DataFrame, order: Sequence[Column] | None = None, name: str = "position") -> DataFrame:
    """Number rows 1..n in `order` without moving them into one partition.

    Rows are range-partitioned on the order and sorted within each range;
    each row's number is its index in the range plus the row count of all
    earlier ranges.  The numbered ranges are checkpointed first, so the
    counts and the rows come from one stored copy even if a task is rerun.
    The order must be total (break ties with a unique column).
    """
    order = rank_order() if order is None else list(order)
    work_folder(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_id")
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range: the number of ranges is the shuffle partition count, a fixed bound.
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.col("_id") - F.shiftleft(F.col("_range").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_range").withColumn(
        name, (F.col("_offset") + local + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_range", "_id", "_offset")


def ranked_scenes(scores: DataFrame) -> DataFrame:
    """Scores best first, numbered: position, then the seven score columns."""
    cols = [c for c in scores.columns]
    return with_positions(scores).select("position", *cols)


def with_band(df: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    return df.withColumn("readiness_band", readiness_band("drs_score", config))


def readiness_bands(scores: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    return scores.select("scene_token", "drs_score", readiness_band("drs_score", config).alias("readiness_band"))


def report_table(labelled: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """The table behind every report view: numbered, labelled, banded scores."""
    return with_positions(with_band(labelled, config)).select(
        "position", "scene_token", *[c for _, c in DIMENSIONS], "drs_score", "scene_name", "description",
        "readiness_band",
    )


def leaderboard(report: DataFrame) -> DataFrame:
    return report.select("position", "scene_name", "description", "drs_score", "readiness_band")


def annotation_quality(report: DataFrame) -> DataFrame:
    return report.select("position", "scene_name", "d4_annotation_validity", "d5_scene_diversity")


def scene_lookup(labelled: DataFrame, name: str | None = None) -> DataFrame:
    """The best-ranked scored scene with exactly this name (at most one row).

    Without a name, takes the one that most scored scenes carry, the smallest of several.
    """
    columns = ["scene_token", "scene_name", "description", *[c for _, c in DIMENSIONS], "drs_score"]
    named = labelled.where(F.col("scene_name").isNotNull() if name is None else F.col("scene_name") == name)
    best = F.min_by(F.struct(*columns), F.struct(-F.col("drs_score"), "scene_token"))
    found = named.groupBy(F.col("scene_name").alias("_name")).agg(F.count(F.lit(1)).alias("_n"), best.alias("_best"))
    return found.orderBy(F.desc("_n"), "_name").limit(1).select("_best.*")


def subscore_breakdown(scores: DataFrame) -> DataFrame:
    """Five rows per scene: dimension label and its rounded score."""
    renamed = scores.select("scene_token", *[F.col(c).alias(label) for label, c in DIMENSIONS])
    return renamed.unpivot("scene_token", [label for label, _ in DIMENSIONS], "dimension", "score")


def _tenths(score: Column) -> Column:
    return F.round(score * F.lit(10.0)).cast("bigint")


def dataset_overview(scores: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: count, mean, min, max and spread of the rounded scores, and whether they cluster."""
    agg = scores.agg(
        F.count(F.lit(1)).alias("scene_count"),
        F.sum(_tenths(F.col("drs_score"))).alias("_tenths"),
        F.min("drs_score").alias("min_drs"),
        F.max("drs_score").alias("max_drs"),
    )
    n = F.col("scene_count")
    width = F.col("max_drs") - F.col("min_drs")
    return agg.select(
        "scene_count",
        F.when(n > 0, round1(F.col("_tenths") / n / F.lit(10.0))).alias("mean_drs"),
        "min_drs",
        "max_drs",
        round1(width).alias("spread"),
        (width < F.lit(float(config.tight_spread))).alias("tight"),
    )


def band_distribution(scores: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scenes per readiness band, every band listed, with its share of all scored scenes."""
    spark = scores.sparkSession
    bands = spark.createDataFrame(
        [(name, i) for i, name in enumerate(config.band_names)], "readiness_band STRING, _order INT"
    )
    counts = readiness_bands(scores, config).groupBy("readiness_band").agg(F.count(F.lit(1)).alias("scene_count"))
    joined = bands.join(counts, "readiness_band", "left")
    count = F.coalesce(F.col("scene_count"), F.lit(0)).cast("bigint")
    total = F.sum(count).over(Window.partitionBy())  # over the few bands
    return joined.orderBy("_order").select(
        "readiness_band",
        count.alias("scene_count"),
        F.when(total > 0, count / total).alias("share"),
    )


def dimension_ranges(scores: DataFrame) -> DataFrame:
    """Min, mean and max of each rounded dimension and of the composite, from one pass."""
    columns = list(DIMENSIONS) + [("DRS", "drs_score")]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (_, c) in enumerate(columns):
        aggs += [F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}"), F.sum(_tenths(F.col(c))).alias(f"sum{i}")]
    totals = scores.agg(*aggs)
    n = F.col("n")
    rows = [
        F.struct(
            F.lit(label).alias("dimension"),
            n.alias("scene_count"),
            F.col(f"min{i}").alias("min_score"),
            F.when(n > 0, F.col(f"sum{i}") / n / F.lit(10.0)).alias("mean_score"),
            F.col(f"max{i}").alias("max_score"),
        )
        for i, (label, _) in enumerate(columns)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def weakest_dimension(scores: DataFrame) -> DataFrame:
    """Per scene, the lowest rounded dimension; ties go to the earliest dimension."""
    lowest = F.least(*[F.col(c) for _, c in DIMENSIONS])
    label = None
    for name, c in DIMENSIONS:
        label = F.when(F.col(c) == lowest, F.lit(name)) if label is None else label.when(F.col(c) == lowest, F.lit(name))
    return scores.select(
        "scene_token", label.alias("weakest_dimension"), lowest.alias("weakest_score"), "drs_score"
    )


def scores_by_log(scores: DataFrame, scenes: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Roll scores up to the drive log of each scene's current scene row."""
    reject_below = config.band_floors[-1][1]
    logs = scenes.select(F.col("token").alias("scene_token"), "log_token")
    agg = scores.join(logs, "scene_token", "inner").groupBy("log_token").agg(
        F.count(F.lit(1)).alias("scene_count"),
        F.sum(_tenths(F.col("drs_score"))).alias("_tenths"),
        F.min("drs_score").alias("min_drs"),
        F.max("drs_score").alias("max_drs"),
        F.count(F.when(F.col("drs_score") < F.lit(reject_below), F.lit(1))).alias("reject_count"),
    )
    return agg.select(
        "log_token", "scene_count", round1(F.col("_tenths") / F.col("scene_count") / F.lit(10.0)).alias("mean_drs"),
        "min_drs", "max_drs", "reject_count",
    )
