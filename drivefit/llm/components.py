"""Connected components of a graph held as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefit.llm.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge to another node.

    `edges` holds node ids in the long columns `a` and `b`, in any direction
    and with repeats.  Returns `node` and `component`, the smallest node id
    reachable; nodes without edges have no row, an empty table gives none.

    Each round every node joins the neighbour that comes first in an order
    drawn anew for that round, and the graph shrinks to the joined nodes.  The
    expected number of rounds is logarithmic even for long chains.  All steps
    are joins and partial aggregations, so a node with very many edges is
    spread over tasks.
    """
    scratch = Scratch(edges.sparkSession)
    apart = edges.where("a <> b")
    live = scratch.store(apart.select("a", "b").union(apart.select(F.col("b"), F.col("a"))).distinct())
    steps: list[DataFrame] = []
    while not live.isEmpty():
        rank = lambda name: F.xxhash64(name, F.lit(len(steps)))
        first = live.groupBy("a").agg(F.min_by("b", rank("b")).alias("b"))
        joined = scratch.store(first.select(
            F.col("a").alias("node"), F.when(rank("b") < rank("a"), F.col("b")).otherwise(F.col("a")).alias("to")))
        steps.append(joined)
        live = scratch.store(
            live.join(joined.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
    if not steps:
        return live.select(F.col("a").alias("node"), F.col("b").alias("component"))
    reached = steps[0]
    for step in steps[1:]:
        onward = step.select(F.col("node").alias("to"), F.col("to").alias("next"))
        reached = reached.join(onward, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    reached = scratch.store(reached)
    smallest = scratch.store(reached.groupBy("to").agg(F.min("node").alias("component")))
    return reached.join(smallest, "to").select("node", "component")


def local_labels(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For links between places 0 to `nodes` - 1 in memory: the smallest place reachable from each."""
    label = np.arange(nodes)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if np.array_equal(before, label):
            return label
