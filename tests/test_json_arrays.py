"""Published JSON arrays, read by many tasks, equal those that Python's parser reads (rows made up for the test)."""

import json
import os
import random

import pytest

from drivefit.schemas import RAW_SCHEMAS
from drivefit.sources.json_arrays import MalformedJson, read_json_arrays, write_json_arrays

SCHEMA = RAW_SCHEMAS["scene"]
NAMES = [f.name for f in SCHEMA.fields]
PARTS = ["plain ", "}", "{", '"', "\\", "] ", ', {"token": "x"', "\n", "é中", '"}, {"', "[", ":"]


def _rows(count, seed):
    rng = random.Random(seed)
    rows = []
    for k in range(count):
        row = {"token": f"t{k}", "description": "".join(rng.choices(PARTS, k=rng.randint(0, 12))), "nbr_samples": k,
               "name": rng.choice([None, "n}", "name"]), "extra": [1, "}", [2]], "log_token": "\\"}
        rows.append({name: row[name] for name in rng.sample(list(row), len(row)) if row[name] is not None or rng.random() < 0.5})
    return rows


def _read(spark, path):
    return [tuple(r) for r in read_json_arrays(spark, path, SCHEMA).sort("_src_file", "_src_row").select(*NAMES).collect()]


@pytest.mark.parametrize("indent,separators", [(None, (",", ":")), (None, (", ", " : ")), (0, None), (2, None)])
@pytest.mark.parametrize("stretch", ["200", "128m"])
def test_any_layout_and_any_cut_give_the_same_rows(spark, tmp_path, indent, separators, stretch):
    rows = _rows(60, 1)
    parts = [rows[:41], [], rows[41:]]
    for k, part in enumerate(parts):
        (tmp_path / f"{k}.json").write_text("\n " + json.dumps(part, indent=indent, separators=separators, ensure_ascii=k == 0) + "\n")
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, stretch)
    try:
        frame = read_json_arrays(spark, str(tmp_path), SCHEMA)
        assert stretch == "128m" or frame.rdd.getNumPartitions() > 3
        assert _read(spark, str(tmp_path)) == [tuple(row.get(name) for name in NAMES) for row in rows]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@pytest.mark.parametrize("text", [
    "", "{}", '{"token": "a"}', '[{"token": "a"}', '[{"token": "a"},]', '[{"token": "a"} {"token": "b"}]', '[{"token": "a"},{"token": "b"',
    '[{"token": "a" "name": "b"}]', "[{'token': 'a'}]", '[{"token": "a"}] x', '[{"token": "a}]', '[{"nbr_samples": "many"}]', '[{"token": "a"}[{"token": "b"}]',
])
def test_malformed_json_fails(spark, tmp_path, text):
    (tmp_path / "scene.json").write_text(text)
    with pytest.raises(Exception) as error:
        _read(spark, str(tmp_path / "scene.json"))
    assert isinstance(error.value, MalformedJson) or "no array of objects" in str(error.value) or "MALFORMED_RECORD" in str(error.value)


def test_written_arrays_read_back_unchanged(spark, tmp_path, data_dir):
    scenes = spark.read.schema(SCHEMA).parquet(os.path.join(data_dir, "odd", "scene.parquet"))
    rows = [tuple(r) for r in scenes.collect()]
    write_json_arrays(spark.createDataFrame(rows, SCHEMA).repartition(5), str(tmp_path / "scene.json"))
    write_json_arrays(spark.createDataFrame([], SCHEMA), str(tmp_path / "none.json"))
    for name in os.listdir(tmp_path / "scene.json"):
        if name.startswith("part-"):
            assert isinstance(json.loads((tmp_path / "scene.json" / name).read_text()), list)
    order = lambda row: [(v is None, v) for v in row]
    assert sorted(_read(spark, str(tmp_path / "scene.json")), key=order) == sorted(rows, key=order)
    assert _read(spark, str(tmp_path / "none.json")) == []


def test_compressed_arrays_are_read_back(spark, tmp_path):
    rows = [(f"t{k}", "n}", '"}, {"', k, "\\", "", "") for k in range(40)]
    path = str(tmp_path / "scene.json")
    write_json_arrays(spark.createDataFrame(rows, SCHEMA).repartition(3), path, "gzip")
    assert any(name.endswith(".gz") for name in os.listdir(path))
    assert sorted(_read(spark, path)) == sorted(rows)
