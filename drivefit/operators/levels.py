"""Quality of sensor coverage, labels and sync for scenes, drive logs and the whole fleet, from one pass over the facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivefit.config import DEFAULT_CONFIG, ReadinessConfig
from drivefit.functions.scalar import us_to_ms

# Items that a sketch keeps at its top level.  Ranks are then off by well under 0.1 % of the values, and exact for fewer values than that.
SKETCH_ITEMS = 4096


def _numbered(names: DataFrame, column: str) -> DataFrame:
    """A number for each distinct name of a dimension table of fixed size, the position of its bit."""
    return F.broadcast(names.select(F.col(column).alias("_name")).where("_name IS NOT NULL").distinct().withColumn(
        "_bit", F.row_number().over(Window.orderBy("_name")) - 1))


def _by_scene(facts: DataFrame, name: str, names: DataFrame, sample_scene: DataFrame, spread: Column) -> DataFrame:
    """Per scene: a bitmap of the `names` that occur, and the number and a sketch of its samples' spreads.

    Facts are reduced to one row per sample before they meet the samples.
    """
    per_sample = facts.groupBy("sample_token").agg(F.collect_set(name).alias("_names"), spread.alias("_spread")).join(sample_scene, "sample_token")
    each = per_sample.select("scene_token", "_spread", F.posexplode_outer("_names").alias("_place", "_name")).join(names, "_name", "left")
    once = F.when(F.coalesce("_place", F.lit(0)) == 0, F.col("_spread"))  # a sample has a row for each of its names
    return each.groupBy("scene_token").agg(
        F.bitmap_construct_agg("_bit").alias("names"), F.count(once).alias("synced"), F.kll_sketch_agg_bigint(once, SKETCH_ITEMS).alias("sketch"))


def quality_by_level(key_frames: DataFrame, annotations: DataFrame, samples: DataFrame, scenes: DataFrame, sensor: DataFrame,
                     category: DataFrame, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per scene, log and fleet: samples, channels and categories covered, and quantiles of the camera-lidar spread.

    The facts are counted once, per scene.  What is kept of them can be merged:
    bitmaps of channels and categories, from which exact distinct counts
    follow, and KLL sketches of the spreads.  Logs and the fleet are merged
    from the rows of their scenes.
    """
    sample_scene = samples.select(F.col("token").alias("sample_token"), "scene_token")
    timed = F.when(F.col("modality").isin(list(config.sync_modalities)), F.col("timestamp"))
    recorded = _by_scene(key_frames, "channel", _numbered(sensor, "channel"), sample_scene, F.max(timed) - F.min(timed))
    labelled = _by_scene(annotations, "category_name", _numbered(category, "name"), sample_scene, F.lit(None).cast("long"))
    of_scene = (
        samples.groupBy("scene_token").agg(F.count(F.lit(1)).alias("samples"))
        .join(recorded.select("scene_token", F.col("names").alias("channels"), "synced", "sketch"), "scene_token", "left")
        .join(labelled.select("scene_token", F.col("names").alias("categories")), "scene_token", "left")
        .join(scenes.select(F.col("token").alias("scene_token"), "log_token"), "scene_token", "left"))

    levels = F.array(
        F.struct(F.lit("scene").alias("level"), F.col("scene_token").alias("token")),
        F.struct(F.lit("log").alias("level"), F.col("log_token").alias("token")),
        F.struct(F.lit("fleet").alias("level"), F.lit("").alias("token")))
    merged = of_scene.withColumn("_at", F.explode(levels)).where("_at.token IS NOT NULL").groupBy("_at").agg(
        F.sum("samples").alias("samples"), F.bitmap_or_agg("channels").alias("channels"), F.bitmap_or_agg("categories").alias("categories"),
        F.coalesce(F.sum("synced"), F.lit(0)).alias("synced"), F.kll_merge_agg_bigint("sketch", SKETCH_ITEMS).alias("sketch"))
    quantile = lambda q: F.when(F.col("synced") > 0, us_to_ms(F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))))
    return merged.select(
        "_at.level", "_at.token", "samples", F.coalesce(F.bitmap_count("channels"), F.lit(0)).alias("channels"),
        F.coalesce(F.bitmap_count("categories"), F.lit(0)).alias("categories"), F.col("synced").alias("synced_samples"),
        quantile(0.5).alias("sync_p50"), quantile(0.9).alias("sync_p90"), quantile(0.99).alias("sync_p99"))
