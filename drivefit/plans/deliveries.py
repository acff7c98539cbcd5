"""Later deliveries of a fleet's tables: what each one changed, how it moved the scores, and how to take one back.

The first load of a folder is delivery 0.  Each later one re-exports some
scenes, in any of the four fact tables, and supersedes earlier rows by token.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivefit.config import DEFAULT_CONFIG, ReadinessConfig
from drivefit.functions.scalar import round1
from drivefit.operators.current import latest_rows
from drivefit.operators.joins import sent_if_few
from drivefit.operators.scores import SCORE_COLUMNS
from drivefit.plans import jobs
from drivefit.plans.tables import DELIVERIES, UNIQUE_TABLES, Fleet, later_deliveries, load_number, with_deliveries
from drivefit.schemas import STORED_SCHEMAS, column_names
from drivefit.sources.scratch import Scratch
from drivefit.sources.store import TableStore

LOADS, WITHDRAWALS = "delivery", "withdrawal"
HISTORY = "score_history"
HISTORY_SCHEMA = "load BIGINT, " + ", ".join(f"{name} {'STRING' if name == 'scene_token' else 'DOUBLE'}" for name in SCORE_COLUMNS)


def delivery_numbers(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all deliveries, ascending; 0 is the first load."""
    later = [later_deliveries(spark, root, table).select("load_no").distinct() for table in DELIVERIES]
    return sorted({0, *(r["load_no"] for r in reduce(DataFrame.union, later).distinct().collect())})


def load_delivery(spark: SparkSession, root: str, store: TableStore, number: int) -> int:
    """Store one delivery, all four tables in one commit, unless it is stored already; returns its commit."""
    if store.last_batch(LOADS) < number:
        fleet = Fleet.delivery(spark, root, number)
        store.load({table: jobs.flattened_batch(fleet, table) for table in jobs.STORED_TABLES}, LOADS, number, count=False)
    return store.commit_of(LOADS, number)


def _change(after, before):
    return round1(after - before) + F.lit(0.0)  # + 0.0 turns -0.0 into 0.0


def score_history(spark: SparkSession, root: str, store: TableStore, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load all deliveries in turn and keep the scores of all scenes after each one.

    Every step is committed by itself: a load with its four tables, then its
    scores.  After a stop, the next run goes on with the first step that has no
    commit.  Scores are taken from the tables as they were after the load,
    which stay readable, so it doesn't matter when they are taken.
    """
    for place, number in enumerate(delivery_numbers(spark, root), start=1):
        commit = load_delivery(spark, root, store, number)
        if store.last_batch(HISTORY) < place:
            scored = jobs.score_store(store, config, at=commit).select(F.lit(place).cast("long").alias("load"), *SCORE_COLUMNS)
            store.write(HISTORY, store.read(HISTORY, HISTORY_SCHEMA).unionByName(scored), [(HISTORY, place)])
    of_scene = Window.partitionBy("scene_token").orderBy("load")
    before = F.when(F.lag("load").over(of_scene) == F.col("load") - 1, F.lag("drs_score").over(of_scene))
    return store.read(HISTORY, HISTORY_SCHEMA).withColumn("drs_change", _change(F.col("drs_score"), before))


def reexport_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each later delivery changed in the stored tables: new and altered rows, with the columns that differ.

    Only tokens that some later delivery holds are compared, each with its own
    row before that delivery.
    """
    fleet = Fleet.with_deliveries(spark, root)
    return reduce(DataFrame.unionByName, [_table_changes(fleet, table) for table in jobs.STORED_TABLES])


def _table_changes(fleet: Fleet, table: str) -> DataFrame:
    names = [name for name in column_names(STORED_SCHEMAS[table]) if name != "token"]
    rows = jobs.flattened_batch(fleet, table).withColumn("load_no", load_number())
    touched = rows.where("load_no > 0").select("token").distinct()
    # Of each delivery the last row of a token counts.
    each = latest_rows(rows.join(touched, "token", "left_semi").withColumn("_version", F.struct("token", "load_no")), "_version")
    before = F.lag(F.struct(*names)).over(Window.partitionBy("token").orderBy("load_no"))
    differing = F.array_compact(F.array(*[F.when(~F.col(name).eqNullSafe(F.col("_before")[name]), F.lit(name)) for name in sorted(names)]))
    return (
        each.withColumn("_before", before).where("load_no > 0").withColumn("_columns", differing)
        .where(F.col("_before").isNull() | (F.size("_columns") > 0))
        .select("load_no", F.lit(table).alias("table_name"), "token",
                F.when(F.col("_before").isNull(), "new").otherwise("changed").alias("change"),
                F.when(F.col("_before").isNull(), "").otherwise(F.array_join("_columns", ",")).alias("changed_columns")))


def _without(spark: SparkSession, root: str, left_out: list[int]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """By stored table: the tokens that the first delivery of `left_out` brought, and their rows in all deliveries not left out."""
    scratch, gone, frames = Scratch(spark), {}, {}
    for table, target in zip(DELIVERIES, jobs.STORED_TABLES):
        rows = with_deliveries(spark, root, table)
        rows = rows.where("is_key_frame") if table == "sample_data" else rows
        gone[target] = scratch.store(rows.where(load_number() == left_out[0]).select("token").distinct())
        frames[table] = rows.where(~load_number().isin(left_out)).join(sent_if_few(gone[target]), "token", "left_semi")
    lookups = Fleet(spark, root)
    fleet = Fleet.from_frames(spark, {table: lookups.raw(table) for table in UNIQUE_TABLES} | frames)
    return gone, {target: jobs.flattened_batch(fleet, target) for target in jobs.STORED_TABLES}


def withdraw_delivery(spark: SparkSession, root: str, store: TableStore, number: int, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Take one delivery out of the stored tables and show how the score of every scene changes.

    Deliveries that aren't stored yet are loaded first.  Rows that only the
    withdrawn one brought go; those it replaced get the values that the others
    give them.  All four tables change in one commit, after which a repeated
    withdrawal does nothing.
    """
    for other in delivery_numbers(spark, root):
        load_delivery(spark, root, store, other)
    withdrawn = store.applied(WITHDRAWALS)
    if number not in withdrawn:
        gone, remade = _without(spark, root, [number, *withdrawn])
        store.load(remade, WITHDRAWALS, number, withdrawn=gone, count=False)
    commit = store.commit_of(WITHDRAWALS, number)
    before = jobs.score_store(store, config, at=commit - 1).select("scene_token", F.col("drs_score").alias("drs_before"))
    after = jobs.score_store(store, config, at=commit).select("scene_token", F.col("drs_score").alias("drs_after"))
    return before.join(after, "scene_token", "full").select(
        "scene_token", "drs_before", "drs_after", _change(F.col("drs_after"), F.col("drs_before")).alias("drs_change"))
