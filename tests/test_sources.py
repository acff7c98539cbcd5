"""Raw readers: declared schemas, file-order positions, JSON arrays and JSON Lines (rows made up for the test)."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from drivefit.operators.current import latest_rows
from drivefit.sources.raw import SchemaMismatch, read_raw

SCENES = [
    {"token": "a", "name": "one", "description": "first", "nbr_samples": 2, "log_token": "l",
     "first_sample_token": "s1", "last_sample_token": "s2"},
    {"token": "b", "name": "two", "description": None, "nbr_samples": 0, "log_token": "l",
     "first_sample_token": "", "last_sample_token": ""},
    {"token": "a", "name": "one", "description": "re-exported", "nbr_samples": 3, "log_token": "l",
     "first_sample_token": "s1", "last_sample_token": "s3"},
]


def _folder():
    return tempfile.mkdtemp(prefix="raw-read-")


def test_json_array_keeps_file_order_and_latest_export_wins(spark):
    folder = _folder()
    with open(os.path.join(folder, "scene.json"), "w") as fh:
        json.dump(SCENES, fh, indent=2)
    raw = read_raw(spark, os.path.join(folder, "scene.json"), "scene", fmt="json_array")
    assert raw.count() == 3
    current = {r.token: r.description for r in latest_rows(raw).collect()}
    assert current == {"a": "re-exported", "b": None}


def test_json_lines(spark):
    folder = _folder()
    with open(os.path.join(folder, "scene.json"), "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in SCENES))
    raw = read_raw(spark, os.path.join(folder, "scene.json"), "scene", fmt="json")
    assert [r.nbr_samples for r in raw.orderBy("_src_row").collect()] == [2, 0, 3]


def test_parquet_rows_are_numbered_in_file_order(spark, data_dir):
    raw = read_raw(spark, os.path.join(data_dir, "sf0.001", "scene_sample.parquet"), "scene_sample")
    rows = raw.agg(F.min("_src_row"), F.max("_src_row"), F.count(F.lit(1)), F.countDistinct("_src_row")).first()
    assert rows[0] == 0 and rows[1] == rows[2] - 1 and rows[3] == rows[2]


def test_strict_read_rejects_missing_or_retyped_columns(spark):
    folder = _folder()
    spark.createDataFrame([("t", "n")], "token STRING, name STRING").write.parquet(os.path.join(folder, "missing"))
    with pytest.raises(SchemaMismatch, match="missing column description"):
        read_raw(spark, os.path.join(folder, "missing"), "scene", strict=True)
    spark.createDataFrame([("t", "c", "m")], "token STRING, channel STRING, modality STRING").withColumn(
        "channel", F.lit(1)
    ).write.parquet(os.path.join(folder, "retyped"))
    with pytest.raises(SchemaMismatch, match="column channel is int"):
        read_raw(spark, os.path.join(folder, "retyped"), "sensor", strict=True)


def test_strict_read_checks_every_part_file(spark, data_dir):
    folder = _folder()
    scenes = spark.read.parquet(os.path.join(data_dir, "sf0.001", "scene.parquet"))
    scenes.limit(5).write.parquet(os.path.join(folder, "scene"))
    assert read_raw(spark, os.path.join(folder, "scene"), "scene", strict=True).count() == 5
    scenes.limit(5).drop("nbr_samples").write.mode("append").parquet(os.path.join(folder, "scene"))
    with pytest.raises(SchemaMismatch, match="missing column nbr_samples"):
        read_raw(spark, os.path.join(folder, "scene"), "scene", strict=True)
