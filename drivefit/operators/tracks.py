"""How well sensor points support the objects tracked through a scene."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivefit.operators.reports import with_positions


def object_track_evidence(annotations: DataFrame, samples: DataFrame, stretch: int = 10_000) -> DataFrame:
    """Per object and scene: its span of samples, and the longest run in it without a lidar or radar point.

    `annotations` holds sample_token, instance_token, category_name and
    `valid`.  Samples are numbered by scene and time over the whole fleet, so
    a distance in a scene is a difference of two numbers, and no scene is
    sorted in one task.  The gaps between an object's confirmed samples are
    taken inside stretches of `stretch` numbers first and then between
    neighbouring stretches, which bounds the rows that one task sorts.
    """
    numbered = with_positions(
        samples.select(F.col("token").alias("sample_token"), "scene_token", "timestamp"),
        [F.col("scene_token"), F.col("timestamp"), F.col("sample_token")], "_at").drop("timestamp")
    track = ["instance_token", "scene_token"]
    seen = annotations.groupBy("sample_token", "instance_token").agg(
        F.max(F.coalesce("valid", F.lit(False))).alias("_confirmed"), F.max("category_name").alias("category_name"))
    placed = seen.join(numbered, "sample_token").withColumn("_hit", F.when(F.col("_confirmed"), F.col("_at"))).withColumn(
        "_stretch", F.floor(F.col("_at") / F.lit(stretch)))
    inside = Window.partitionBy(*track, "_stretch").orderBy("_at")
    before = F.last("_hit", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    stretches = placed.withColumn("_gap", F.col("_hit") - before - 1).groupBy(*track, "_stretch").agg(
        F.max("category_name").alias("category_name"), F.count(F.lit(1)).alias("_labelled"), F.count("_hit").alias("_hits"),
        F.min("_at").alias("_from"), F.max("_at").alias("_to"), F.min("_hit").alias("_first"), F.max("_hit").alias("_last"),
        F.max("_gap").alias("_gap"))
    across = Window.partitionBy(*track).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    linked = stretches.withColumn("_cross", F.col("_first") - F.last("_last", ignorenulls=True).over(across) - 1)
    whole = linked.groupBy(*track).agg(
        F.max("category_name").alias("category_name"), F.sum("_labelled").alias("labelled_samples"),
        F.sum("_hits").alias("confirmed_samples"), F.min("_from").alias("_from"), F.max("_to").alias("_to"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.max(F.greatest("_gap", "_cross")).alias("_gap"))
    span = F.col("_to") - F.col("_from") + 1
    longest = F.greatest(F.coalesce("_gap", F.lit(0)), F.col("_first") - F.col("_from"), F.col("_to") - F.col("_last"))
    return whole.select(
        *track, "category_name", span.alias("span_samples"), "labelled_samples", "confirmed_samples",
        F.when(F.col("_first").isNull(), span).otherwise(longest).alias("longest_unconfirmed_run"))
