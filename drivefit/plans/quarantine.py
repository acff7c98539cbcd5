"""Load raw tables whose references may be broken: faulty rows are set aside with their faults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from drivefit.operators.current import latest_rows_in_place, repeated_hashes
from drivefit.operators.joins import sent_if_few
from drivefit.plans import jobs
from drivefit.plans.tables import Fleet
from drivefit.schemas import RAW_SCHEMAS
from drivefit.sources.scratch import Scratch
from drivefit.sources.store import TableStore

FAULTS = ArrayType(StructType().add("fault", "string").add("missing_token", "string"))
LOOKUPS = {"sample_data": ("calibrated_sensor", "sensor"), "sample_annotation": ("object_instance", "category")}
# Stored table that the good rows go to, by raw table.
TARGETS = {"sample_data": "sensor_data", "sample_annotation": "annotations"}


def _lookup(fleet: Fleet, table: str, via: str, parent: str, message: str) -> DataFrame:
    """Tokens of `table` with the first token, if any, that names nothing on the way to `parent`."""
    parents = fleet.raw(parent).select(F.col("token").alias(via), F.lit(True).alias("_known"))
    fault = F.when(F.col("_known").isNull(), F.struct(F.lit(message).alias("fault"), F.col(via).alias("missing_token")))
    return fleet.raw(table).select("token", via).join(parents, via, "left").select(
        F.col("token").alias("_ref"), F.lit(True).alias("_found"), fault.alias("_beyond"))


def _faulty(rows: DataFrame, samples: DataFrame, column: str, lookup: DataFrame, message: str, scratch: Scratch) -> DataFrame:
    """The rows that refer to something that doesn't exist, with their `faults`.

    The values that name nothing are found first.  They are few as a rule, so
    the rows needn't be moved to where the samples and objects are.
    """
    fault = lambda name, value: F.struct(F.lit(name).alias("fault"), value.alias("missing_token"))
    of_sample = rows.select(F.col("sample_token").alias("_of")).distinct().join(samples, F.col("_of") == F.col("token"), "left_anti")
    beyond = F.when(F.col("_found").isNull(), fault(message, F.col("_to"))).otherwise(F.col("_beyond"))
    of_lookup = rows.select(F.col(column).alias("_to")).distinct().join(lookup, F.col("_to") == F.col("_ref"), "left").select(
        "_to", beyond.alias("_fault")).where("_fault IS NOT NULL")
    no_sample, no_reference = (
        sent_if_few(scratch.store(missing)) for missing in (of_sample.select("_of", fault("unknown_sample", F.col("_of")).alias("_sample_fault")), of_lookup))
    joined = rows.join(no_sample, F.col("sample_token").eqNullSafe(F.col("_of")), "left").join(
        no_reference, F.col(column).eqNullSafe(F.col("_to")), "left")
    return joined.withColumn("faults", F.array_compact(F.array("_sample_fault", "_fault"))).where(F.size("faults") > 0).drop(
        "_of", "_to", "_sample_fault", "_fault")


def quarantine_load(fleet: Fleet, store: TableStore) -> DataFrame:
    """Load all four tables; sensor records and annotations with broken references are set aside, not stored.

    The faulty ones among the current rows of each fact table are written,
    whole and with their faults, to `checked_sample_data` or
    `checked_sample_annotation`, whose column `faulty` is a folder level.  The
    others go on to the stored tables, where no earlier version of a faulty
    row stays.  All six tables change in one commit.  Returns one row per
    faulty row and fault.
    """
    scratch = Scratch(fleet.spark)
    references = {
        "sample_data": ("calibrated_sensor_token", "unknown_calibration", _lookup(fleet, "calibrated_sensor", "sensor_token", "sensor", "unknown_calibration")),
        "sample_annotation": ("instance_token", "unknown_object", _lookup(fleet, "object_instance", "category_token", "category", "unknown_object")),
    }
    batches = {table: jobs.flattened_batch(fleet, table) for table in ("scenes", "samples")}
    folders, set_aside = {}, {}
    for table, (column, message, lookup) in references.items():
        rows = fleet.raw(table).where("is_key_frame") if table == "sample_data" else fleet.raw(table)
        current = latest_rows_in_place(rows, sent_if_few(scratch.store(repeated_hashes(rows))))
        faulty = _faulty(current, fleet.raw("scene_sample").select("token"), column, lookup, message, scratch).withColumn("faulty", F.lit(True))
        folders[f"checked_{table}"] = folder = store.write_folder(f"checked_{table}", faulty, by="faulty")
        set_aside[TARGETS[table]] = tokens = fleet.spark.read.schema("token STRING").parquet(folder)
        good = current.join(sent_if_few(tokens), "token", "left_anti")
        batches[TARGETS[table]] = jobs.flattened_batch(
            Fleet.from_frames(fleet.spark, {name: fleet.raw(name) for name in LOOKUPS[table]} | {table: good}), TARGETS[table])
    store.load(batches, withdrawn=set_aside, also=folders, count=False)
    return faults(store)


def faults(store: TableStore) -> DataFrame:
    """One row per fault of the rows that the last load set aside."""
    found = []
    for table in TARGETS:
        schema = StructType([*RAW_SCHEMAS[table].fields]).add("faults", FAULTS).add("faulty", "boolean")
        rows = store.read(f"checked_{table}", schema).where("faulty")
        found.append(rows.select(F.lit(table).alias("table_name"), "token", F.explode("faults").alias("_f")).select("table_name", "token", "_f.*"))
    return found[0].unionByName(found[1])
