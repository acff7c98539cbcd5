"""Fleet analyses without reference SQL of their own, against plain versions."""

import math
import os

import pytest

from drivefit.plans import queries
from drivefit.plans.duckdb_sql import SPREADS_BY_LEVEL, WITH_DIMENSIONS
from drivefit.testing.compare import duckdb_connection, sql_rows


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_rare_categories_weigh_more(spark, root):
    pairs = sql_rows(duckdb_connection(root), WITH_DIMENSIONS + """
        SELECT DISTINCT m.scene_token, a.category_name FROM ann a JOIN cur_sample m ON m.token = a.sample_token WHERE a.category_name IS NOT NULL""")
    scenes, names = {s for s, _ in pairs}, {c for _, c in pairs}
    weight = {c: math.log(1 + len(scenes) / sum(c == other for _, other in pairs)) for c in names}
    got = {r["scene_token"]: r for r in queries.rarity_weighted_diversity(spark, root).collect()}
    assert got.keys() == scenes
    for scene, row in got.items():
        own = [c for s, c in pairs if s == scene]
        assert row["categories"] == len(own)
        assert row["rarity_weighted_diversity"] == pytest.approx(100 * sum(weight[c] for c in own) / sum(weight.values()))


def test_sync_quantiles_are_within_their_rank_error(spark, root):
    con = duckdb_connection(root)
    spreads = sorted(next(row[-1] for row in sql_rows(con, f"{SPREADS_BY_LEVEL} ORDER BY level <> 'fleet'")))
    every = sorted(v for (v,) in sql_rows(con, WITH_DIMENSIONS + "SELECT spread_us FROM cl_spread"))
    assert set(spreads) <= set(every)
    got = queries.sync_delta_quantiles(spark, root).first()
    assert got["samples"] == len(every)
    for q, value in ((0.5, got["p50"]), (0.9, got["p90"]), (0.99, got["p99"])):
        at = math.ceil(q * len(every)) - 1
        assert every[max(at - 1, 0)] / 1000 <= value <= every[min(at + 1, len(every) - 1)] / 1000
