"""Right values for what a faulty export breaks in scene and sample rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefit.operators.in_time import with_neighbours


def right_samples(samples: DataFrame) -> DataFrame:
    """Current samples with `right`: the `prev` and `next` that follow from the order in time, empty at the ends.

    Where two samples of a scene share a timestamp their order is uncertain,
    and the links of that scene stay as they are.
    """
    certain = _headers(samples).select(F.col("scene_token").alias("_scene"), "certain")
    linked = with_neighbours(samples, "scene_token", "timestamp", ["timestamp", "token"], F.col("token")).join(
        certain, F.col("scene_token") == F.col("_scene"))
    value = lambda side, link: F.when(F.col("certain"), F.coalesce(side, F.lit(""))).otherwise(F.col(link)).alias(link)
    return linked.select(*samples.columns, F.struct(value("before", "prev"), value("after", "next")).alias("right"))


def right_scenes(scenes: DataFrame, samples: DataFrame) -> DataFrame:
    """Current scene rows with `right`: their sample count and, if the order is certain, their first and last sample.

    A scene without samples keeps its values.
    """
    found = _headers(samples)
    joined = scenes.join(found, scenes["token"] == found["scene_token"], "left")
    end = lambda known, name: F.when(F.col("certain"), F.col(known)).otherwise(F.col(name)).alias(name)
    return joined.select(*[scenes[name] for name in scenes.columns], F.struct(
        F.coalesce(F.col("count").cast("int"), "nbr_samples").alias("nbr_samples"),
        end("first", "first_sample_token"), end("last", "last_sample_token")).alias("right"))


def _headers(samples: DataFrame) -> DataFrame:
    """Per scene: its samples, the ends in time, and whether no two of them share a timestamp."""
    instants = samples.groupBy("scene_token", "timestamp").agg(F.count(F.lit(1)).alias("n"), F.min("token").alias("token"))
    return instants.groupBy("scene_token").agg(
        F.sum("n").alias("count"), (F.max("n") == 1).alias("certain"),
        F.min_by("token", "timestamp").alias("first"), F.max_by("token", "timestamp").alias("last"))


def repaired(rows: DataFrame) -> DataFrame:
    """The rows with their right values in place of those they came with."""
    right = set(rows.schema["right"].dataType.names)
    return rows.select(*[F.col(f"right.{name}") if name in right else F.col(name) for name in rows.columns if name != "right"])


def repairs(rows: DataFrame, table: str) -> DataFrame:
    """One row per value that isn't the right one."""
    change = lambda name: F.when(~F.col(name).eqNullSafe(F.col(f"right.{name}")), F.struct(
        F.lit(name).alias("column_name"), F.col(name).cast("string").alias("old_value"), F.col(f"right.{name}").cast("string").alias("new_value")))
    changes = F.array_compact(F.array(*[change(name) for name in rows.schema["right"].dataType.names]))
    return rows.select(F.lit(table).alias("table_name"), "token", F.explode(changes).alias("_c")).select("table_name", "token", "_c.*")
