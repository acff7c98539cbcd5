"""Near-duplicate texts by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivefit.llm.batches import small_text_batches
from drivefit.llm.blocks import bucket_blocks
from drivefit.llm.components import connected_components, local_labels
from drivefit.llm.scratch import Scratch

SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SPACE = re.compile(rb"[\x20\x09-\x0D]")
SLICE = 1 << 20
# Row v holds the eight bits of the byte v, highest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def _slices(data: bytes) -> Iterator[bytes]:
    """The data in slices of about `SLICE` bytes that end where a word ends."""
    at = 0
    while at < len(data):
        gap = SPACE.search(data, at + SLICE)
        upto = gap.start() if gap else len(data)
        yield data[at:upto]
        at = upto


def _ones(words: list[bytes], shingle_words: int) -> np.ndarray:
    """For each of the 64 bits, how many shingles of these words have it in their hash."""
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle_words].tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())])
    columns = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    return np.concatenate([np.bincount(columns[:, k], minlength=256) @ BITS for k in range(8)])


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned 64-bit number; 0 without a word.

    Works through slices of the text, as its words and their hashes take many
    times its own memory.
    """
    words: list[bytes] = []
    ones, shingles = np.zeros(64, np.int64), 0
    for part in _slices((text or "").encode().translate(LOWER)):
        words += part.split()
        if len(words) >= shingle_words:
            ones += _ones(words, shingle_words)
            shingles += len(words) - shingle_words + 1
            words = words[len(words) - shingle_words + 1:]  # the next slice's first shingles begin with these
    if not shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big")


def fingerprint(text: str, shingle_words: int = 4) -> Column:
    """SimHash of a text column as a (signed) long.

    A-Z are lower-cased; words are runs of characters other than space and
    the control characters 9 to 13.  Every shingle of `shingle_words` words,
    repeats included, is hashed with XXH64; a bit is set when more than half
    of the hashes have it.  A text of fewer words is one shingle; a null text
    or one without words has fingerprint 0.
    """
    small_text_batches()

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(F.col(text))


def _keys(bits: Column, max_distance: int, blocks: int) -> Column:
    """Every choice of `blocks - max_distance` of the fingerprint's blocks, as (choice, its bits)."""
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - max_distance):
        mask = sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return F.explode(F.array(*[
        F.struct(F.lit(k).alias("choice"), bits.bitwiseAND(F.lit(mask)).alias("bits")) for k, mask in enumerate(masks)]))


def _link_blocks(max_distance: int):
    """Per batch of blocks: a spanning forest of the pairs within `max_distance` bits."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            lengths = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().field("fp").to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(lengths)), lengths)
            found = []
            for step in range(1, int(lengths.max(initial=1))):
                near = np.flatnonzero(
                    (owner[step:] == owner[:-step]) & (np.bitwise_count((flat[step:] ^ flat[:-step]).view(np.uint64)) <= max_distance))
                found.append(np.stack([near, near + step]))
            a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
            label = local_labels(len(flat), a, b)
            moved = np.flatnonzero(label != np.arange(len(flat)))
            yield pa.RecordBatch.from_arrays([pa.array(flat[moved]), pa.array(flat[label[moved]])], names=["a", "b"])

    return link


def blocks_for(fingerprints: int, max_distance: int) -> int:
    """The fewest blocks with which a key is shared by two of so many random fingerprints at most."""
    blocks = max_distance + 2
    while blocks < 64 and fingerprints > 2 << (64 * (blocks - max_distance) // blocks):
        blocks += 1
    return blocks


def fingerprint_groups(prints: DataFrame, max_distance: int = 4, blocks: int | None = None) -> DataFrame:
    """Group fingerprints that are linked, directly or through others, by at most `max_distance` bits.

    `prints` holds distinct longs in column `fp`.  A fingerprint is cut into
    `blocks` blocks.  Two that differ in at most `max_distance` bits agree in
    at least `blocks - max_distance` whole blocks, so joining on every such
    choice of blocks finds every pair; the Hamming distance is then checked.
    More blocks give longer keys and fewer chance candidates, but more keys
    for each fingerprint; without a number `blocks_for` chooses it by the
    number of fingerprints, so candidates don't grow with its square.  Returns `fp` and `group`, one member's fingerprint,
    for fingerprints with a link.
    """
    blocks = blocks or blocks_for(prints.count(), max_distance)
    keyed = prints.select("fp", _keys(F.col("fp"), max_distance, blocks).alias("key")).select("fp", "key.choice", "key.bits")
    together = bucket_blocks(keyed, ["choice", "bits"], "fp", ["fp"]).select("block")
    forest = together.mapInArrow(_link_blocks(max_distance), "a long, b long")
    return connected_components(forest).select(F.col("node").alias("fp"), F.col("component").alias("group"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4,
                    max_distance: int = 4, blocks: int | None = None) -> DataFrame:
    """One row per document: its id, `fingerprint` (16 hex digits) and `component_id`.

    `component_id` is the smallest id reachable through fingerprints that
    differ in at most `max_distance` bits, the document itself included.
    Copies share a fingerprint and are compared as one.  Texts without words
    (null, empty, blank) have fingerprint 0 and link like any other.  An empty
    table gives no rows; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    printed = scratch.store(docs.select(F.col(id_column).alias("id"), fingerprint(text_column, shingle_words).alias("fp")))
    firsts = scratch.store(printed.groupBy("fp").agg(F.min("id").alias("first")))
    groups = fingerprint_groups(firsts.select("fp"), max_distance, blocks)
    grouped = firsts.join(groups, "fp", "left").withColumn("group", F.coalesce("group", "fp"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    component = scratch.store(grouped.join(smallest, "group").select("fp", "component_id"))
    return printed.join(component, "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4,
                     max_distance: int = 4, blocks: int | None = None) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id stays.

    Columns are those of `docs`.  Rows that repeat an id all stay or all go.
    """
    others = near_duplicates(docs, id_column, text_column, shingle_words, max_distance, blocks).where(
        F.col(id_column) != F.col("component_id"))
    return docs.join(others.select(id_column), id_column, "left_anti").select(docs.columns)
