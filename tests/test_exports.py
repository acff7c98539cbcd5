"""Datasets written by the library: what goes in, that they can be read again, and that a second pass finds nothing to do."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from drivefit.operators.in_time import with_neighbours
from drivefit.plans import queries
from drivefit.plans.duckdb_sql import  SPREADS_BY_LEVEL
from drivefit.testing.compare import duckdb_connection, sql_rows


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_levels_are_exact_but_for_quantiles(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = {row[:2]: row[2:] for row in sql_rows(duckdb_connection(root), SPREADS_BY_LEVEL)}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in queries.quality_by_level(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (samples, channels, categories, spreads) in want.items():
        spreads, n = sorted(spreads or []), len(spreads or [])
        assert got[key][:4] == (samples, channels, categories, n)
        for q, value in zip((0.5, 0.9, 0.99), got[key][4:]):
            at, off = math.ceil(q * n) - 1, math.ceil(0.01 * n)
            assert value is None if not n else spreads[max(at - off, 0)] / 1000 <= value <= spreads[min(at + off, n - 1)] / 1000


@pytest.mark.parametrize("bucket", [1, 7, 1000])
def test_neighbours_are_found_across_buckets(spark, bucket):
    rng = random.Random(bucket)
    rows = [(rng.choice("ab"), rng.randint(-60, 60), k, rng.random() < 0.3) for k in range(120)]
    frame = spark.createDataFrame(rows, "g string, t long, k long, marked boolean")
    found = with_neighbours(frame, "g", "t", ["t", "k"], F.when(F.col("marked"), F.col("k")), bucket_us=bucket).collect()
    assert len(found) == len(rows)
    for r in found:
        marks = sorted((t, k) for g, t, k, marked in rows if marked and g == r["g"])
        before, after = [k for t, k in marks if (t, k) < (r["t"], r["k"])], [k for t, k in marks if (t, k) > (r["t"], r["k"])]
        assert (r["before"], r["after"]) == (before[-1] if before else None, after[0] if after else None)
