"""Hand-computed scores and single-purpose cases for the scoring rules."""

import pytest
from pyspark.sql import functions as F

from drivefit.functions.scalar import readiness_band, round1
from drivefit.operators import checks, reports
from drivefit.plans.tables import Fleet
from tests.hand_data import MS, T0, hand_tables

EXPECTED = {
    # scene: (D1, D2, D3, D4, D5, DRS, band)
    "scA": (100.0, 100.0, 25.0, 56.2, 13.0, 67.6, "Marginal"),
    "scB": (25.0, 37.5, 16.7, 0.0, 0.0, 19.0, "Reject"),
    "scC": (8.3, 100.0, 0.0, 0.0, 4.3, 27.5, "Reject"),
    "scD": (8.3, 100.0, 100.0, 100.0, 4.3, 67.5, "Marginal"),
    "scE": (16.7, 0.0, 50.0, 100.0, 4.3, 34.6, "Reject"),
}


@pytest.fixture(scope="module")
def fleet(spark):
    return Fleet.from_frames(spark, hand_tables(spark))


def test_retired_and_documented_variants(fleet):
    all_sensors = checks.timestamp_alignment(fleet.key_frames, modalities=(), threshold_ms=50.0)
    a = {r.sample_token: r.sync_delta_ms for r in all_sensors.collect()}
    assert a["A0"] == a["A1"] == a["A2"] == 80.0
    spreads = checks.sample_spreads(fleet.key_frames, ("camera", "lidar")).join(fleet.sample_scene, "sample_token")
    from drivefit.operators.scores import d3_per_sample_clamp

    per_sample = {r.scene_token: r.d3_per_sample for r in d3_per_sample_clamp(spreads).collect()}
    assert round(per_sample["scB"], 1) == 33.3


def test_round1_rounds_binary_value_half_even(spark):
    df = spark.createDataFrame([(0.15,), (72.25,), (72.35,), (72.45,), (56.25,)], "x DOUBLE")
    assert [r[0] for r in df.select(round1("x")).collect()] == [0.1, 72.2, 72.3, 72.5, 56.2]


def test_band_floors_are_inclusive(spark):
    scores = [90.0, 89.9, 76.0, 75.9, 61.0, 60.9, 41.0, 40.9]
    df = spark.createDataFrame([(s,) for s in scores], "s DOUBLE")
    assert [r[0] for r in df.select(readiness_band("s")).collect()] == [
        "Excellent", "Good", "Good", "Marginal", "Marginal", "Needs Repair", "Needs Repair", "Reject"]


def test_sync_threshold_is_inclusive(spark):
    extra = {
        "scene_sample": [("G0", "scG", T0, "", ""), ("H0", "scH", T0, "", "")],
        "sample_data": [
            ("g1", "G0", "cs-LIDAR_TOP", T0, True, "e", "f", "x", 0, 0),
            ("g2", "G0", "cs-CAM_1", T0 + 60 * MS, True, "e", "f", "x", 0, 0),
            ("h1", "H0", "cs-LIDAR_TOP", T0, True, "e", "f", "x", 0, 0),
            ("h2", "H0", "cs-CAM_1", T0 + 60 * MS + 1, True, "e", "f", "x", 0, 0),
        ],
    }
    fleet = Fleet.from_frames(spark, hand_tables(spark, extra))
    flags = {r.sample_token: r.within_threshold for r in checks.timestamp_alignment(fleet.key_frames).collect()}
    assert flags["G0"] is True and flags["H0"] is False


def test_negative_count_is_neither_valid_nor_ghost(spark):
    extra = {"sample_annotation": [("neg", "D0", "in-car", "4", [], -1, 0)]}
    fleet = Fleet.from_frames(spark, hand_tables(spark, extra))
    row = checks.annotation_validity(fleet.annotations, fleet.sample_scene).where(F.col("scene_token") == "scD").first()
    assert (row.total_annotations, row.valid_annotations, row.ghost_annotations) == (2, 1, 0)


def test_equal_scores_rank_by_token_and_lookup_picks_best(spark):
    df = spark.createDataFrame(
        [("t2", 50.0, "same"), ("t1", 50.0, "same"), ("t3", 70.0, "other"), ("t0", 40.0, "same")],
        "scene_token STRING, drs_score DOUBLE, scene_name STRING",
    )
    ranked = reports.with_positions(df).orderBy("position").collect()
    assert [r.scene_token for r in ranked] == ["t3", "t1", "t2", "t0"]
    labelled = df.select("*", *[F.lit(0.0).alias(c) for c in (
        "d1_sensor_coverage", "d2_frame_completeness", "d3_timestamp_alignment", "d4_annotation_validity",
        "d5_scene_diversity")], F.lit(None).cast("string").alias("description"))
    assert [r.scene_token for r in reports.scene_lookup(labelled, "same").collect()] == ["t1"]


def test_empty_scores_give_empty_overview(spark):
    empty = spark.createDataFrame([], "scene_token STRING, drs_score DOUBLE")
    row = reports.dataset_overview(empty).first()
    assert row.scene_count == 0 and row.mean_drs is None and row.min_drs is None and row.tight is None
