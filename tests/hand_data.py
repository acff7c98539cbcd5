"""A small hand-computed fleet: six scenes whose scores are worked out by hand.

All rows are made up for the tests.  Scene A is a complete rig, B has one
channel of each kind with growing camera lag, C only radar, D one camera,
E one sample (zero duration), F only sweeps (so it gets no score).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import LongType, StringType, StructField, StructType

from drivefit.schemas import RAW_SCHEMAS

T0 = 1_700_000_000_000_000
SEC = 1_000_000
MS = 1_000

CHANNELS = [("LIDAR_TOP", "lidar")] + [(f"CAM_{i}", "camera") for i in range(1, 7)] + [
    (f"RADAR_{i}", "radar") for i in range(1, 6)
]


def _frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """Rows in file order, numbered like a single exported file."""
    schema = StructType(RAW_SCHEMAS[table].fields + [
        StructField("_src_file", StringType()), StructField("_src_row", LongType()),
    ])
    return spark.createDataFrame([(*r, "hand", i) for i, r in enumerate(rows)], schema)


def hand_tables(spark: SparkSession, extra: dict[str, list[tuple]] | None = None) -> dict[str, DataFrame]:
    """Raw tables of the hand-computed fleet, with position columns; `extra` rows are appended."""
    extra = extra or {}
    sensors = [(f"se-{c}", c, m) for c, m in CHANNELS]
    calibrations = [(f"cs-{c}", f"se-{c}", [0.0, 0.0, 0.0], [1.0, 0.0, 0.0, 0.0], []) for c, _ in CHANNELS]
    categories = [("cat-car", "car", "d"), ("cat-truck", "truck", "d"), ("cat-person", "person", "d")]
    instances = [(f"in-{n}", f"cat-{n}", 1, "", "") for n in ("car", "truck", "person")]

    samples_at = {"A": [0, 0.5, 1], "B": [0, 2, 4], "C": [0, 0.5], "D": [0, 0.5], "E": [0], "F": [0, 0.5]}
    scenes, samples, records, annotations = [], [], [], []
    for scene, times in samples_at.items():
        tokens = [f"{scene}{i}" for i in range(len(times))]
        scenes.append((f"sc{scene}", f"scene-{scene}", f"scene {scene}", len(times), "log1", tokens[0], tokens[-1]))
        for i, (tok, t) in enumerate(zip(tokens, times)):
            prev = tokens[i - 1] if i else ""
            nxt = tokens[i + 1] if i + 1 < len(tokens) else ""
            samples.append((tok, f"sc{scene}", T0 + int(t * SEC), prev, nxt))

    def record(sample: str, channel: str, ts: int, key: bool = True):
        n = len(records)
        records.append((f"sd{n}", sample, f"cs-{channel}", ts, key, f"ep{n}", f"f{n}", "jpg", 0, 0))

    ts = {tok: t for tok, _, t, _, _ in samples}
    for i in range(3):
        s = f"A{i}"
        record(s, "LIDAR_TOP", ts[s])
        for c in range(1, 7):
            record(s, f"CAM_{c}", ts[s] + 45 * MS)
        for r in range(1, 6):
            record(s, f"RADAR_{r}", ts[s] + 80 * MS)
    for i, lag in enumerate((10, 50, 90)):
        s = f"B{i}"
        record(s, "LIDAR_TOP", ts[s])
        record(s, "RADAR_1", ts[s])
        record(s, "CAM_1", ts[s] + lag * MS)
    for s in ("C0", "C1"):
        record(s, "RADAR_1", ts[s])
    for s in ("D0", "D1"):
        record(s, "CAM_1", ts[s])
    record("E0", "LIDAR_TOP", ts["E0"])
    record("E0", "CAM_1", ts["E0"] + 30 * MS)
    for s in ("F0", "F1"):
        record(s, "LIDAR_TOP", ts[s], key=False)

    def annotate(sample: str, lidar, radar, category: str):
        n = len(annotations)
        annotations.append((f"an{n}", sample, f"in-{category}", "4", [], lidar, radar))

    annotate("A0", 5, 0, "car")
    annotate("A1", 0, 2, "truck")
    annotate("A2", 3, 1, "person")
    annotate("A0", 0, 0, "car")
    annotate("C0", 0, 0, "car")
    annotate("D0", 1, 0, "car")
    annotate("E0", 1, 0, "car")
    annotate("F0", 1, 0, "car")

    rows = {
        "scene": scenes, "scene_sample": samples, "sample_data": records, "calibrated_sensor": calibrations,
        "sensor": sensors, "sample_annotation": annotations, "object_instance": instances, "category": categories,
    }
    for table, more in extra.items():
        rows[table] = rows[table] + more
    return {t: _frame(spark, t, r) for t, r in rows.items()}


def with_sequence(df: DataFrame) -> DataFrame:
    """Give an in-memory batch the position columns, in its current order."""
    return df.withColumn("_src_file", F.lit("batch")).withColumn("_src_row", F.monotonically_increasing_id())
