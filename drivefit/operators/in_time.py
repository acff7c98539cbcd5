"""Find each row's neighbours in time without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(rows: DataFrame, group: str, time: str, order: list[str], mark: Column, bucket_us: int = 60_000_000) -> DataFrame:
    """`rows` with `before` and `after`: the nearest marks on earlier and later rows of the same `group`.

    `mark` is null on rows that aren't to be found.  `order` starts with the
    column `time`.  Rows are sorted within time buckets of `bucket_us`.  What
    lies beyond a bucket's ends comes from a table with the first and last mark
    of every bucket.
    """
    placed = rows.withColumn("_mark", mark).withColumn("_bucket", F.floor(F.col(time) / F.lit(bucket_us)))
    place = F.when(F.col("_mark").isNotNull(), F.struct(*order))
    ends = placed.groupBy(group, "_bucket").agg(F.min_by("_mark", place).alias("_first"), F.max_by("_mark", place).alias("_last"))
    upto_here = (Window.unboundedPreceding, -1)
    nearest = lambda column, by, keys: F.last(column, ignorenulls=True).over(Window.partitionBy(*keys).orderBy(*by).rowsBetween(*upto_here))
    backwards = [F.col(name).desc() for name in order]
    beyond = ends.select(
        F.col(group).alias("_group"), F.col("_bucket").alias("_of"),
        nearest("_last", [F.col("_bucket")], [group]).alias("_earlier"), nearest("_first", [F.col("_bucket").desc()], [group]).alias("_later"))
    inner = placed.withColumn("before", nearest("_mark", order, [group, "_bucket"])).withColumn(
        "after", nearest("_mark", backwards, [group, "_bucket"]))
    return (
        inner.join(beyond, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_of")))
        .withColumn("before", F.coalesce("before", "_earlier")).withColumn("after", F.coalesce("after", "_later"))
        .drop("_mark", "_bucket", "_group", "_of", "_earlier", "_later"))
