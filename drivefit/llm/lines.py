"""Drop lines that many documents share, with an index that can also forget documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefit.llm.batches import small_text_batches
from drivefit.llm.cuckoo import CuckooFilter
from drivefit.llm.scratch import Scratch

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
REFERENCES = "high long, low long, docs long"
FILTERS = "shard long, filter binary"
# A filter is built in one task and sent to all others whole, so it must not grow with the corpus.
KEYS_PER_SHARD = 250_000


def line_digest(line: bytes, min_chars: int) -> bytes:
    """128-bit hash of a line's key, or nothing for a key shorter than `min_chars` code points.

    The key is the line without space and the control characters 9 to 13 at
    both ends, A-Z lower-cased.
    """
    key = line.strip().translate(LOWER)
    return xxhash.xxh3_128_digest(key) if len(key) >= min_chars and len(key.decode()) >= min_chars else b""


def _halves(digests: bytes) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(digests, np.int64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _document_keys(min_chars: int):
    """Per batch of texts: the distinct line keys of each document."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0):
                own = {line_digest(line, min_chars) for line in (text.as_py() or "").encode().split(b"\n")}
                own.discard(b"")
                found.extend(own)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _halves(b"".join(found))], names=["high", "low"])

    return keys


def _update_filter(shard: tuple, keys: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    """Bring one shard's filter up to date; `keys` are those frequent before or now."""
    now = keys[keys["is_in"]]
    entering, leaving = now[~now["was_in"]], keys[keys["was_in"] & ~keys["is_in"]]
    held = CuckooFilter.from_bytes(stored["filter"].iloc[0]) if len(stored) else CuckooFilter.for_keys(len(now))
    held.remove(leaving["high"].to_numpy(), leaving["low"].to_numpy())
    room = len(now)
    fits = held.add(entering["high"].to_numpy(), entering["low"].to_numpy())
    while not fits:
        room *= 2
        held = CuckooFilter.for_keys(room)
        fits = held.add(now["high"].to_numpy(), now["low"].to_numpy())
    return pd.DataFrame({"shard": [shard[0]], "filter": [held.to_bytes()]})


class LineIndex:
    """Which lines are shared by at least `min_docs` documents, kept up to date.

    `references` holds the exact number of documents of every line key.
    `filters` holds one cuckoo filter for each of `shards` shards of the keys
    that reach `min_docs`; there are more shards when there are more such keys.  `insert` and `delete` return the index after the
    change and leave this one as it is, so any step can be taken back: deleting
    documents restores what the index was before they came.
    """

    def __init__(self, references: DataFrame, filters: DataFrame, min_docs: int, min_chars: int, shards: int):
        self.references, self.filters = references, filters
        self.min_docs, self.min_chars, self.shards = min_docs, min_chars, shards

    @classmethod
    def empty(cls, spark: SparkSession, min_docs: int = 10, min_chars: int = 1, shards: int = 64) -> LineIndex:
        return cls(spark.createDataFrame([], REFERENCES), spark.createDataFrame([], FILTERS), min_docs, min_chars, shards)

    def insert(self, docs: DataFrame, text_column: str = "text") -> LineIndex:
        """The index with the lines of these documents added."""
        return self._change(docs, text_column, 1)

    def delete(self, docs: DataFrame, text_column: str = "text") -> LineIndex:
        """The index without these documents, which must have been inserted with the same texts."""
        return self._change(docs, text_column, -1)

    def _change(self, docs: DataFrame, text_column: str, sign: int) -> LineIndex:
        small_text_batches()
        scratch = Scratch(docs.sparkSession)
        change = docs.select(text_column).mapInArrow(_document_keys(self.min_chars), "high long, low long")
        counted = scratch.store(
            self.references.select("high", "low", F.col("docs").alias("before"), F.lit(0).cast("long").alias("change"))
            .unionByName(change.select("high", "low", F.lit(0).cast("long").alias("before"), F.lit(sign).cast("long").alias("change")))
            .groupBy("high", "low").agg(F.sum("before").alias("before"), F.sum("change").alias("change"))
            .select("high", "low", "before", (F.col("before") + F.col("change")).alias("docs")))
        shards, held = self.shards, self.filters
        reached = counted.where(F.col("docs") >= self.min_docs).count()
        while reached > KEYS_PER_SHARD * shards:
            shards *= 2
        if shards > self.shards:  # the keys are dealt anew, into empty filters
            held = held.limit(0)
        frequent = counted.select(
            F.pmod("high", F.lit(shards)).alias("shard"), F.shiftright("high", 16).alias("high"), "low",
            ((F.col("before") >= self.min_docs) & F.lit(shards == self.shards)).alias("was_in"), (F.col("docs") >= self.min_docs).alias("is_in"),
        ).where("was_in OR is_in")
        filters = frequent.groupBy("shard").cogroup(held.groupBy("shard")).applyInPandas(_update_filter, FILTERS)
        return LineIndex(counted.where("docs > 0").select("high", "low", "docs"), scratch.store(filters),
                         self.min_docs, self.min_chars, shards)

    def drop_frequent(self, docs: DataFrame, text_column: str = "text", max_broadcast_bytes: int = 64 << 20) -> DataFrame:
        """The documents with `_lines`, a struct of `text`, `n_lines` and `n_dropped`.

        `text` is the document without its frequent lines, the others joined by
        line breaks; `n_lines` counts its lines before that.  A null text stays
        null and counts as one empty line.  The documents must be in the index.
        The texts are never shuffled: the filters go to the tasks, as many
        shards at a time as `max_broadcast_bytes` admits, and the few keys that
        a filter takes for frequent by mistake are looked up in the exact
        counts beforehand.
        """
        spark = docs.sparkSession
        scratch = Scratch(spark)
        rounds: list[list[int]] = [[]]
        room = max_broadcast_bytes
        for shard, size in self.filters.select("shard", F.length("filter")).sort("shard").collect():
            if rounds[-1] and size > room:
                rounds.append([])
                room = max_broadcast_bytes
            rounds[-1].append(shard)
            room -= size
        result = docs.withColumn("_lines", F.struct(
            F.col(text_column).alias("text"), F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")))
        for number, shards in enumerate(rounds):
            if number:
                result = scratch.store(result)
            held = {r["shard"]: bytes(r["filter"]) for r in self.filters.where(F.col("shard").isin(shards)).collect()}
            filters = spark.sparkContext.broadcast(held)
            rare = self.references.where(F.col("docs") < self.min_docs).select("high", "low")
            mistaken = {tuple(r) for r in rare.mapInArrow(_mistaken(filters, self.shards), "high long, low long").collect()}
            step = _without_frequent(filters, mistaken, self.min_chars, self.shards)(F.col("_lines.text"))
            result = result.withColumn("_step", step).withColumn("_lines", F.struct(
                F.col("_step.text").alias("text"),
                (F.col("_step.n_lines") if number == 0 else F.col("_lines.n_lines")).alias("n_lines"),
                (F.col("_lines.n_dropped") + F.col("_step.n_dropped")).alias("n_dropped"))).drop("_step")
        return result


class _Shards:
    """The filters of several shards, opened once in a task."""

    def __init__(self, held: dict[int, bytes], shards: int):
        self.filters = {shard: CuckooFilter.from_bytes(data) for shard, data in held.items()}
        self.shards = shards

    def contains(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        found = np.zeros(len(high), bool)
        shard_of = high % self.shards
        for shard, held in self.filters.items():
            mine = np.flatnonzero(shard_of == shard)
            found[mine] = held.contains(high[mine] >> 16, low[mine])
        return found


def _mistaken(filters, shards: int):
    """Keys of a batch that the filters take for frequent."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Shards(filters.value, shards)
        for batch in batches:
            hits = held.contains(*(batch.column(k).to_numpy() for k in (0, 1)))
            yield batch.filter(pa.array(hits))

    return found


def _without_frequent(filters, mistaken: set[tuple[int, int]], min_chars: int, shards: int):
    """UDF that drops the lines whose keys the filters hold."""

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def dropped(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held = _Shards(filters.value, shards)
        for texts in batches:
            split = [(text or "").encode().split(b"\n") for text in texts]
            digests = [line_digest(line, min_chars) for lines in split for line in lines]
            keyed = np.array([bool(d) for d in digests], bool)
            high, low = _halves(b"".join(digests))
            hits = held.contains(high, low)
            if mistaken:
                hits &= [key not in mistaken for key in zip(high.tolist(), low.tolist())]
            frequent = np.zeros(len(digests), bool)
            frequent[np.flatnonzero(keyed)[hits]] = True
            rows, at = [], 0
            for text, lines in zip(texts, split):
                drop = frequent[at:at + len(lines)]
                at += len(lines)
                count = int(drop.sum())
                kept = b"\n".join([x for x, gone in zip(lines, drop) if not gone]).decode() if count else text
                rows.append((kept, len(lines), count))
            yield pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return dropped


def dedupe_lines(docs: DataFrame, text_column: str = "text", min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """The documents without the lines that at least `min_docs` of them share; see `LineIndex.drop_frequent`."""
    return LineIndex.empty(docs.sparkSession, min_docs, min_chars).insert(docs, text_column).drop_frequent(docs, text_column)
