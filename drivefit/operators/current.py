"""Resolve repeated exports: keep the last row of every token in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivefit.sources.raw import POSITION_COLUMNS


def latest_rows(df: DataFrame, key: str = "token", keep_position: bool = False) -> DataFrame:
    """One row per `key`: the row that comes last in file order.

    Planned as `row_number() = 1` over the key, which Spark executes with a
    partial group limit before the shuffle: each map task forwards at most one
    row per key, so a key repeated millions of times does not pile up in one
    reducer.  Needs the position columns added by the raw readers.
    """
    order = Window.partitionBy(key).orderBy(F.col("_src_file").desc(), F.col("_src_row").desc())
    out = df.withColumn("_latest", F.row_number().over(order)).where(F.col("_latest") == 1).drop("_latest")
    return out if keep_position else out.drop(*POSITION_COLUMNS)


def repeated_hashes(df: DataFrame, key: str = "token") -> DataFrame:
    """Hashes (`_hash`) of all values of `key` that several rows hold, and of some others at most."""
    return df.groupBy(F.xxhash64(key).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_hash")


def latest_rows_in_place(df: DataFrame, repeated: DataFrame, key: str = "token") -> DataFrame:
    """`latest_rows` with positions, given the `repeated_hashes` of `df`: only rows with those hashes are moved."""
    hashed = df.withColumn("_hash", F.xxhash64(key))
    again = latest_rows(hashed.join(repeated, "_hash", "left_semi"), key, keep_position=True)
    return hashed.join(repeated, "_hash", "left_anti").unionByName(again).drop("_hash")
