"""Number the rows of a table in a given order without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefit.llm.scratch import Scratch


def with_positions(rows: DataFrame, order: list[str], scratch: Scratch) -> DataFrame:
    """`rows` with the long column `position`: 0, 1, 2, ... by `order`.

    The rows are dealt to tasks by ranges of the order and sorted there; each
    range then starts where the counts of those before it end.  `rows` should
    be a stored table, since finding the ranges reads it once more.
    """
    inside = (1 << 33) - 1  # monotonically_increasing_id counts rows in its lower 33 bits
    ranged = scratch.store(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()))
    counts = ranged.groupBy(F.shiftright("_row", 33).alias("_range")).count().sort("_range").collect()
    starts, total = [], 0
    for number, count in counts:
        starts.append((number, total))
        total += count
    start = rows.sparkSession.createDataFrame(starts, "_range long, _start long")
    return (
        ranged.withColumn("_range", F.shiftright("_row", 33)).join(F.broadcast(start), "_range")
        .withColumn("position", F.col("_start") + F.col("_row").bitwiseAND(F.lit(inside)))
        .drop("_range", "_start", "_row"))
