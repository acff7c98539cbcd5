"""Sample chain walk: plain chains, cross-scene links, lost samples and loops (rows made up for the test)."""

import duckdb

from drivefit.operators.chains import _double, sample_chain_walk
from drivefit.plans.duckdb_sql import SAMPLE_CHAIN_WALK
from drivefit.session import work_folder
from drivefit.testing.compare import diff_rows

SCENES = [
    ("s1", "n", "d", 3, "l", "a1", "a3"),   # a1 -> a2 -> a3
    ("s2", "n", "d", 2, "l", "b1", "b2"),   # b1 -> x1 (scene s3) -> ends
    ("s3", "n", "d", 1, "l", "x1", "x1"),
    ("s4", "n", "d", 3, "l", "c1", "c3"),   # c1 -> c2 -> c3 -> c2: loop
    ("s5", "n", "d", 2, "l", "lost", "e2"),  # first sample missing
    ("s6", "n", "d", 2, "l", "e1", "e2"),   # e1 -> lost sample
]
SAMPLES = [
    ("a1", "s1", 1, "", "a2"), ("a2", "s1", 2, "a1", "a3"), ("a3", "s1", 3, "a2", ""),
    ("b1", "s2", 1, "", "x1"), ("x1", "s3", 2, "b1", ""),
    ("c1", "s4", 1, "", "c2"), ("c2", "s4", 2, "c1", "c3"), ("c3", "s4", 3, "c2", "c2"),
    ("e1", "s6", 1, "", "gone"),
]


def test_chain_walk_matches_recursive_sql(spark):
    work_folder(spark)
    scenes = spark.createDataFrame(SCENES, "token STRING, name STRING, description STRING, nbr_samples INT, "
                                           "log_token STRING, first_sample_token STRING, last_sample_token STRING")
    samples = spark.createDataFrame(SAMPLES, "token STRING, scene_token STRING, timestamp BIGINT, prev STRING, next STRING")
    got = {r.scene_token: tuple(r) for r in sample_chain_walk(scenes, samples).collect()}
    assert got["s1"] == ("s1", 3, True, 0, 3)
    assert got["s2"] == ("s2", 2, False, 1, 2)
    assert got["s4"] == ("s4", 3, True, 0, 3)
    assert got["s5"] == ("s5", 0, False, 0, 2)
    assert got["s6"] == ("s6", 1, False, 0, 2)
    con = duckdb.connect()
    con.register("scene", scenes.toPandas())
    con.register("scene_sample", samples.toPandas())
    assert diff_rows(list(got.values()), con.execute(SAMPLE_CHAIN_WALK).fetchall()) == []


def _walk_by_hand(scenes, samples):
    """The chain walk done one link at a time in plain Python, for comparison."""
    by_token = {t: (scene, nxt) for t, scene, _, _, nxt in samples}
    out = {}
    for token, _, _, declared, _, first, last in scenes:
        seen, order, cur = set(), [], first
        while cur in by_token and cur not in seen:
            seen.add(cur)
            order.append(cur)
            cur = by_token[cur][1]
        foreign = sum(1 for t in order if by_token[t][0] != token)
        out[token] = (token, len(order), bool(order) and order[-1] == last, foreign, declared)
    return out


def test_chain_walk_with_many_loops_matches_a_link_by_link_walk(spark):
    import random

    work_folder(spark)
    rng = random.Random(7)
    # Made-up graph: 300 samples over 40 scenes, successors drawn at random, so chains
    # run into loops of many lengths (self-loops included), end, or leave their scene.
    tokens = [f"t{i:03d}" for i in range(300)]
    samples = []
    for i, t in enumerate(tokens):
        r = rng.random()
        nxt = "" if r < 0.05 else ("gone" if r < 0.08 else (t if r < 0.1 else rng.choice(tokens)))
        samples.append((t, f"s{i % 40:02d}", i, "", nxt))
    scenes = [
        (f"s{j:02d}", "n", "d", 5, "l", rng.choice(tokens + ["missing"]), rng.choice(tokens)) for j in range(40)
    ]
    scene_df = spark.createDataFrame(scenes, "token STRING, name STRING, description STRING, nbr_samples INT, "
                                             "log_token STRING, first_sample_token STRING, last_sample_token STRING")
    sample_df = spark.createDataFrame(samples, "token STRING, scene_token STRING, timestamp BIGINT, prev STRING, "
                                               "next STRING")
    got = {r.scene_token: tuple(r) for r in sample_chain_walk(scene_df, sample_df).collect()}
    assert got == _walk_by_hand(scenes, samples)


def test_finished_samples_leave_the_walk(spark):
    work_folder(spark)
    # Made-up chains: one of 40 samples and 30 of two.
    links = [(f"long{k:02d}", f"long{k + 1:02d}" if k < 39 else "") for k in range(40)]
    links += [x for k in range(30) for x in ((f"a{k:02d}", f"b{k:02d}"), (f"b{k:02d}", ""))]
    levels, final = _double(spark.createDataFrame(links, "token STRING, next STRING"))
    assert [level.count() for level in levels] == [39 + 30, 38, 36, 32, 24, 8]
    assert {r["v"]: (r["term"], r["dist"]) for r in final.where("v LIKE 'long%'").collect()} == {
        f"long{k:02d}": ("long39", 39 - k) for k in range(40)}
    assert final.where("looping").isEmpty() and final.count() == len(links)


def test_a_loop_takes_rounds_by_its_own_length_and_plans_stay_small(spark, capsys):
    work_folder(spark)
    # Made-up chains: 300 of two samples, and a loop of three with a sample before it.
    links = [x for k in range(300) for x in ((f"a{k:03d}", f"b{k:03d}"), (f"b{k:03d}", ""))]
    links += [("in", "x"), ("x", "y"), ("y", "z"), ("z", "x")]
    levels, final = _double(spark.createDataFrame(links, "token STRING, next STRING"))
    assert [level.count() for level in levels] == [304, 4, 4, 4]
    assert {r["v"]: r["mn"] for r in final.where("looping").collect()} == {"in": "in", "x": "x", "y": "x", "z": "x"}
    levels[-1].explain(mode="cost")
    assert "EiB" not in capsys.readouterr().out
