"""Near-duplicate vectors by cosine, with binary codes that say which pairs are worth computing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefit.llm.blocks import bucket_blocks
from drivefit.llm.components import connected_components, local_labels
from drivefit.llm.scratch import Scratch

# Standard deviations that an estimate may be off before its pair is ruled out.
CONFIDENCE = 4.0
# Rotated components are also kept as whole numbers from -LEVELS to LEVELS, two to a byte.
LEVELS = 7


@lru_cache(maxsize=128)
def rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation of vectors of `size` components, kept for the next batches of a worker."""
    q, r = np.linalg.qr(np.random.default_rng([size, seed]).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class BinaryCodes:
    """Signs of randomly rotated vectors, the buckets they fall into, and inner products estimated from them.

    A code is the nearest corner of a cube to the rotated vector.  Its stored
    factor, the inner product of the two, corrects the estimate: the inner
    product of a code and another rotated vector, divided by the factor, is
    right on average over the rotations, and its error has a known bound.  The
    other vector is kept in four bits a component, with the length of what
    that rounds away, so estimates need neither of the vectors.

    Buckets are groups of `bits` signs.  Two vectors with cosine `threshold`
    agree in one sign with probability 1 - angle / pi; there are as many
    groups as it takes for them to share a bucket with probability `recall`.
    """

    SCHEMA = "buckets array<int>, code binary, rounded binary, factor float, scale float, lost float"

    def __init__(self, bits: int, threshold: float, recall: float):
        self.bits, self.threshold = bits, threshold
        meet = (1 - math.acos(threshold) / math.pi) ** bits
        self.tables = max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet)))

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """The bucket of each vector (row) in each table (column)."""
        size = unit.shape[1]
        bits = min(self.bits, size)
        each = size // bits
        signs = [unit @ rotation(size, k + 1)[:, :each * bits] > 0 for k in range(-(-self.tables // each))]
        signs = np.concatenate(signs, axis=1)[:, :self.tables * bits].reshape(len(unit), self.tables, bits)
        return signs @ (1 << np.arange(bits, dtype=np.int32))

    def codes(self, unit: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of each vector: packed signs, packed rounded components, correction factor, scale and length of the rounding error."""
        size = unit.shape[1]
        turned = unit @ rotation(size, 0)
        scale = np.abs(turned).max(axis=1) / LEVELS
        rounded = np.rint(turned / scale[:, None])
        lost = np.linalg.norm(turned - rounded * scale[:, None], axis=1)
        halves = np.zeros((len(unit), size + size % 2), np.uint8)
        halves[:, :size] = rounded + LEVELS
        return (np.packbits(turned > 0, axis=1), halves[:, ::2] << 4 | halves[:, 1::2],
                np.abs(turned).sum(axis=1) / math.sqrt(size), scale, lost)

    def may_link(self, size: int, code: np.ndarray, rounded: np.ndarray, factor: np.ndarray, scale: np.ndarray,
                 lost: np.ndarray) -> np.ndarray:
        """Which pairs of vectors of `size` components the confidence bounds don't rule out, from either side."""
        corners = (np.unpackbits(code, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(math.sqrt(size))
        turned = np.stack([rounded >> 4, rounded & 15], axis=2).reshape(len(code), -1)[:, :size].astype(np.float32) - LEVELS
        estimate = (turned * scale[:, None].astype(np.float32)) @ corners.T / factor.astype(np.float32)
        error = CONFIDENCE * np.sqrt((np.maximum(0, 1 - factor ** 2) + lost[:, None] ** 2) / max(1, size - 1)) / factor
        likely = estimate + error.astype(np.float32) >= self.threshold
        return likely & likely.T


def _binary(rows: np.ndarray) -> pa.Array:
    """An Arrow array with the bytes of each row."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _bytes(column: pa.Array) -> np.ndarray:
    """The bytes of an Arrow array whose values are equally long, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _coded(codes: BinaryCodes):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                unit = unit_vectors(part.column("vector").flatten().to_numpy().reshape(-1, size))
                buckets = codes.buckets(unit)
                code, rounded, *numbers = codes.codes(unit)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("copies"), pa.array(np.full(len(unit), size, np.int32)),
                     pa.ListArray.from_arrays(np.arange(len(unit) + 1, dtype=np.int32) * codes.tables, buckets.ravel()),
                     _binary(code), _binary(rounded), *(pa.array(x.astype(np.float32)) for x in numbers)],
                    names=["id", "copies", "size", "buckets", "code", "rounded", "factor", "scale", "lost"])

    return of


def _met_before(earlier: pa.Array, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of places share a bucket in one of the tables before this one."""
    met = np.zeros(len(a), bool)
    for column in earlier.flatten().to_numpy().reshape(len(earlier), -1).T:
        met |= column[a] == column[b]
    return met


BLOCK = ["size", "table", "bucket", "low", "high"]
MEMBER = "part long, id long, copies long, earlier array<int>"


def _likely(codes: BinaryCodes):
    """Per block of a bucket: the members that may link with another one they haven't met in an earlier table."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                size, _, _, low, high = (batch.column(name)[row].as_py() for name in BLOCK)
                members = batch.column("block")[row].values
                part = members.field("part").to_numpy()
                maybe = np.triu(codes.may_link(
                    size, _bytes(members.field("code")), _bytes(members.field("rounded")),
                    *(members.field(name).to_numpy() for name in ("factor", "scale", "lost"))), 1)
                if low != high:
                    maybe &= part[:, None] != part[None, :]
                a, b = np.nonzero(maybe)
                new = ~_met_before(members.field("earlier"), a, b)
                kept = np.union1d(a[new], b[new])
                if len(kept):
                    same = batch.slice(row, 1).select(BLOCK).take(pa.array(np.zeros(len(kept), np.int64)))
                    yield pa.RecordBatch.from_arrays(
                        [*same.columns, *(members.field(name).take(pa.array(kept)) for name in ("part", "id", "copies", "earlier"))],
                        names=[*BLOCK, "part", "id", "copies", "earlier"])

    return of


def _links(threshold: float):
    """Per block of a bucket: how many links each vector gains and the first vector it hangs together with."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for low, high, block in zip(*(batch.column(name) for name in ("low", "high", "block"))):
                members = block.values
                ids, copies, part = (members.field(k).to_numpy() for k in ("id", "copies", "part"))
                unit = unit_vectors(members.field("vector").flatten().to_numpy().reshape(len(ids), -1))
                close = np.triu(unit @ unit.T >= threshold, 1)
                if low.as_py() != high.as_py():
                    close &= part[:, None] != part[None, :]
                a, b = np.nonzero(close)
                # A pair that meets in several tables counts in the first of them.
                new = ~_met_before(members.field("earlier"), a, b)
                a, b = a[new], b[new]
                links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                linked = np.flatnonzero(links)
                found.append((ids[linked], links[linked].astype(np.int64), ids[local_labels(len(ids), a, b)[linked]]))
            columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["id", "links", "first"])

    return of


def linked_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.9,
                   recall: float = 0.999, bucket_rows: int = 200) -> DataFrame:
    """One row per vector: its id, `n_links` and `component_id`.

    `n_links` counts the other vectors with a cosine of at least `threshold`;
    `component_id` is the smallest id reachable by links, itself included.
    Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing; so do vectors of different lengths.

    Ids are expected to be unique.  Other columns are ignored, and an empty
    table gives none.

    Only vectors that share a bucket are compared, with buckets of about
    `bucket_rows` unrelated vectors at any table size.  The buckets hold codes;
    vectors are fetched only for those that may link with another of a bucket.  A pair exactly at the
    threshold is found with probability `recall`, closer ones more surely; no
    pair below it is ever linked.  Copies of a vector are compared once.
    """
    scratch = Scratch(vectors.sparkSession)
    vector = F.col(vector_column)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    fine = vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)
    rows = scratch.store(vectors.select(
        F.col(id_column).alias("id"), F.when(fine, vector).alias("vector"),
        F.when(fine, F.xxhash64(vector)).alias("high"), F.when(fine, F.xxhash64(F.lit(1), vector)).alias("low")))
    classes = scratch.store(rows.where("vector IS NOT NULL").groupBy("high", "low").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")))
    bits = min(30, max(4, round(math.log2(max(1, classes.count()) / bucket_rows))))
    codes = BinaryCodes(bits, threshold, recall)
    coded = scratch.store(classes.select("id", "copies", "vector").mapInArrow(
        _coded(codes), f"id long, copies long, size int, {codes.SCHEMA}"))
    dealt = coded.select("*", F.posexplode("buckets").alias("table", "bucket")).withColumn("earlier", F.slice("buckets", F.lit(1), F.col("table")))
    blocks = bucket_blocks(dealt, ["size", "table", "bucket"], "id", ["id", "copies", "earlier", "code", "rounded", "factor", "scale", "lost"])
    likely = blocks.select(*BLOCK, "block").mapInArrow(_likely(codes), f"size int, table int, bucket int, low long, high long, {MEMBER}")
    compared = (
        scratch.store(likely).join(classes.select("id", "vector"), "id")
        .groupBy(*BLOCK).agg(F.collect_list(F.struct("part", "id", "copies", "earlier", "vector")).alias("block")))
    found = scratch.store(compared.select("low", "high", "block").mapInArrow(_links(threshold), "id long, links long, first long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    each = (
        classes.select("high", "low", "id", "copies")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("high", "low", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id")))
    return rows.select("id", "high", "low").join(each, ["high", "low"], "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
