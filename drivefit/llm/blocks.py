"""Bring the members of each bucket together in arrays of bounded length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefit.llm.scratch import Scratch


def bucket_blocks(rows: DataFrame, keys: list[str], spread: str, members: list[str], block_rows: int = 256) -> DataFrame:
    """Arrays in which every two rows of a bucket meet exactly once.

    A bucket is the set of `rows` with equal `keys`.  Buckets of one row are
    left out.  A bucket of more than `block_rows` rows is dealt into parts by
    the hash of column `spread`, and each pair of parts forms an array of its
    own, so no array grows with its bucket.  Returns the keys, `low` and
    `high` (the two parts; equal for pairs inside one part) and `block`, an
    array of structs of `part` and the `members` columns.
    """
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    sizes = Scratch(rows.sparkSession).store(counted)  # joined from storage, a hot bucket can be split over tasks
    parts = F.ceil(F.col("_rows") / block_rows)
    dealt = (
        rows.join(sizes, keys)
        .withColumn("_parts", parts)
        .withColumn("part", F.pmod(F.xxhash64(spread, F.lit(7)), F.col("_parts")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
        .withColumn("low", F.least("part", "_other"))
        .withColumn("high", F.greatest("part", "_other"))
    )
    return dealt.groupBy(*keys, "low", "high").agg(F.collect_list(F.struct("part", *members)).alias("block"))
