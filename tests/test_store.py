"""Keyed upserts into the stored tables and the lookups' failure rules."""

import tempfile

import pytest
from pyspark.sql import functions as F

from drivefit.operators import flatten
from tests.hand_data import T0, hand_tables

SCENE_COLS = "token STRING, name STRING, description STRING, nbr_samples INT, log_token STRING, " \
             "first_sample_token STRING, last_sample_token STRING"


def _scenes(spark, rows):
    return spark.createDataFrame([(t, n, None, 1, "log", "", "") for t, n in rows], SCENE_COLS)


def test_unknown_calibration_fails_only_on_key_frames(spark):
    sweep = [("s-bad", "A0", "cs-missing", T0, False, "e", "f", "x", 0, 0)]
    tables = hand_tables(spark, {"sample_data": sweep})
    ok = flatten.flatten_sensor_data(tables["sample_data"], tables["calibrated_sensor"], tables["sensor"])
    assert ok.where(F.col("token") == "s-bad").count() == 0 and ok.count() > 0
    key = [("k-bad", "A0", "cs-missing", T0, True, "e", "f", "x", 0, 0)]
    tables = hand_tables(spark, {"sample_data": key})
    bad = flatten.flatten_sensor_data(tables["sample_data"], tables["calibrated_sensor"], tables["sensor"])
    with pytest.raises(Exception, match="unknown calibration"):
        bad.collect()


def test_unknown_instance_fails(spark):
    tables = hand_tables(spark, {"sample_annotation": [("bad", "A0", "in-missing", "4", [], 1, 0)]})
    bad = flatten.flatten_annotations(tables["sample_annotation"], tables["object_instance"], tables["category"])
    with pytest.raises(Exception, match="unknown instance"):
        bad.collect()
