"""Size of the batches in which texts travel to Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession


def small_text_batches(rows: int = 500) -> None:
    """Send at most `rows` rows at a time from now on in this session.

    Spark's default of 10,000 suits numbers.  Whole texts are thousands of
    times longer, and a worker holds a batch several times over.
    """
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
