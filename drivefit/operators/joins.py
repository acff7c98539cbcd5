"""Joins of a large table to a small one, and checks on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fail_unmatched(matched: Column, message: str) -> Column:
    """An expression that raises `message` on rows where `matched` is false."""
    return F.when(~matched, F.raise_error(F.lit(message)))


def sent_if_few(stored: DataFrame, most: int = 2_000_000) -> DataFrame:
    """`stored`, marked to be sent to every executor if it has at most `most` rows; above that Spark decides.

    For narrow tables read from Parquet files, whose rows are counted from the
    files' footers.  Spark guesses sizes from those of a join's inputs and may
    shuffle a large table for the sake of a few rows.
    """
    return F.broadcast(stored) if stored.count() <= most else stored
