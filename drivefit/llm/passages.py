"""Remove the passages that an earlier document holds word for word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefit.llm.words import pieces, window_hashes, word_hashes

# What a row of packed keys is for.  In each part they are read in this order.
HELD, ASKED, HELD_AGAIN = 0, 1, 2
PACKED = "part int, role int, ids binary, ends binary, keys binary"
MATCHED = "id long, role int, key long"
# Keys a task gathers before it sends them on, so that each part gets long arrays even when there are very many parts.
GATHERED = 1 << 20


class _Sender:
    """Gathers keys with their documents and packs them by part."""

    def __init__(self, parts: int, kind: type):
        self.parts, self.kind = parts, kind
        self.waiting: list[tuple[int, np.ndarray, np.ndarray]] = []

    def add(self, role: int, ids: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.waiting.append((role, ids, keys))
        if sum(len(keys) for _, _, keys in self.waiting) >= GATHERED:
            yield from self.send()

    def send(self) -> Iterator[pa.RecordBatch]:
        for role in (HELD, ASKED, HELD_AGAIN):
            mine = [(ids, keys) for r, ids, keys in self.waiting if r == role]
            if not sum(len(keys) for _, keys in mine):
                continue
            ids, keys = (np.concatenate(x) for x in zip(*mine))
            part = ((keys >> np.uint64(32)) % np.uint64(self.parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            part, ids, keys = part[order], ids[order], keys[order].astype(self.kind)
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            rows = []
            for a, b in zip(edges, edges[1:]):
                ends = np.flatnonzero(np.diff(ids[a:b], append=ids[b - 1] ^ 1)) + 1
                rows.append((int(part[a]), role, ids[a:b][ends - 1].tobytes(), ends.astype(np.int32).tobytes(), keys[a:b].tobytes()))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "role", "ids", "ends", "keys"])
        self.waiting = []


class _Part:
    """Of one part: every held key with the smallest document that holds it and the largest that asks for it."""

    def __init__(self) -> None:
        self.keys, self.least = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.asked: np.ndarray | None = None

    def hold(self, ids: np.ndarray, keys: np.ndarray) -> None:
        self.waiting.append((ids, keys))
        if sum(len(keys) for _, keys in self.waiting) > max(GATHERED, len(self.keys)):
            self._merge()

    def _merge(self) -> None:
        ids = np.concatenate([self.least, *(ids for ids, _ in self.waiting)])
        keys = np.concatenate([self.keys, *(keys for _, keys in self.waiting)])
        order = np.lexsort((ids, keys))
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        self.keys, self.least, self.waiting = keys[first], ids[order][first], []

    def match(self, role: int, ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Which of the keys asked for a smaller document holds, or which of the held ones a larger document asks for."""
        if self.waiting:
            self._merge()
        if self.asked is None:
            self.asked = np.full(len(self.keys), np.iinfo(np.int64).min)
        if not len(self.keys):
            return np.zeros(len(keys), bool)
        at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        found = self.keys[at] == keys
        if role == HELD_AGAIN:
            return found & (self.asked[at] > ids)
        np.maximum.at(self.asked, at[found], ids[found])
        return found & (self.least[at] < ids)


def _matches(kind: type):
    """Over the packed keys of each part in the order of their roles: those that match another document's."""

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, state = None, _Part()
        for batch in batches:
            for number, role, ids, ends, keys in zip(*(column.to_pylist() for column in batch.columns)):
                if number != part:
                    part, state = number, _Part()
                keys = np.frombuffer(keys, kind).astype(np.uint64)
                owner = np.repeat(np.frombuffer(ids, np.int64), np.diff(np.frombuffer(ends, np.int32), prepend=0))
                if role == HELD:
                    state.hold(owner, keys)
                    continue
                hit = np.flatnonzero(state.match(role, owner, keys))
                if len(hit):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(owner[hit]), pa.array(np.full(len(hit), role, np.int32)), pa.array(keys[hit].view(np.int64))],
                        names=["id", "role", "key"])

    return matches


def _exchange(packed: DataFrame, parts: int, kind: type) -> DataFrame:
    """Bring equal keys together, each part in a task of its own, and return by document the keys that match."""
    return packed.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "role").mapInArrow(_matches(kind), MATCHED)


class _Texts:
    """The words of a batch of documents, as hashes, and where in its document each word stands."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        self.words, ends = word_hashes(texts)
        counts = np.diff(ends, prepend=0)
        self.row = np.repeat(np.arange(len(ends)), counts)
        self.place = np.arange(len(self.words)) - np.repeat(ends - counts, counts)
        self.left = np.repeat(ends, counts) - np.arange(len(self.words))
        self.ids = ids.to_numpy(zero_copy_only=False)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each window of `size` words, and which of them lie within one document."""
        hashes = window_hashes(self.words, size)
        return hashes, self.left[:len(hashes)] >= size

    def among(self, hashes: np.ndarray, lists: pa.Array) -> np.ndarray:
        """Which hashes are in the list of keys that stands beside their document."""
        keys = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        lengths = np.asarray(lists.value_lengths().fill_null(0))
        mixed = lambda values, rows: values ^ (rows.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        return np.isin(mixed(hashes, self.row[:len(hashes)]), mixed(keys, np.repeat(np.arange(len(lengths)), lengths)))


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same documents, a few megabytes of text at a time."""
    for batch in batches:
        for at, upto in pieces(batch.column(1)):
            yield batch.slice(at, upto - at)


def _once(ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once in its document, documents in order."""
    order = np.lexsort((keys, ids))
    ids, keys = ids[order], keys[order]
    new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])])[:len(ids)]
    return ids[new], keys[new]


def _anchors(window: int, block: int, parts: int):
    """Non-overlapping blocks of every document as held keys, and all rolling ones as asked for."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = _Sender(parts, np.uint32)
        for batch in _small(batches):
            texts = _Texts(batch.column(0), batch.column(1))
            hashes, whole = texts.windows(block)
            whole &= (texts.place + texts.left)[:len(hashes)] >= window
            owner = texts.ids[texts.row[:len(hashes)]]
            fixed = whole & (texts.place[:len(hashes)] % block == 0)
            held = _once(owner[fixed], hashes[fixed])
            for role, (ids, keys) in ((HELD, held), (ASKED, _once(owner[whole], hashes[whole])), (HELD_AGAIN, held)):
                yield from sender.add(role, ids, keys)
        yield from sender.send()

    return anchors


def _extensions(window: int, block: int, parts: int):
    """The windows around the blocks that matched: of earlier documents as held keys, of later ones as asked for."""

    def extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = _Sender(parts, np.uint64)
        for batch in _small(batches):
            texts = _Texts(batch.column(0), batch.column(1))
            blocks, _ = texts.windows(block)
            hashes, whole = texts.windows(window)
            owner = texts.ids[texts.row[:len(hashes)]]
            low = blocks & np.uint64(0xFFFFFFFF)
            fixed = texts.place[:len(blocks)] % block == 0
            for role, hits in ((HELD, texts.among(low, batch.column(2)) & fixed), (ASKED, texts.among(low, batch.column(3)))):
                before = np.concatenate([[0], np.cumsum(hits)])
                reach = window - block + 1
                near = whole & (before[reach:reach + len(hashes)] > before[:len(hashes)])
                yield from sender.add(role, *_once(owner[near], hashes[near]))
        yield from sender.send()

    return extensions


def _without(window: int):
    """UDF that drops the words covered by the windows whose keys are given."""

    @F.pandas_udf("text string, n_words long, n_removed long")
    def without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, keys in batches:
            rows = []
            for text, repeated in zip(texts, keys):
                words = (text or "").encode().split()
                gone = np.zeros(len(words), bool)
                if repeated is not None and len(repeated):
                    hashes = window_hashes(word_hashes(pa.array([text]))[0], window)
                    hits = np.isin(hashes, np.asarray(repeated, np.int64).view(np.uint64))
                    cover = np.zeros(len(words) + 1, np.int64)
                    cover[:len(hits)] += hits
                    cover[window:window + len(hits)] -= hits
                    gone = np.cumsum(cover)[:-1] > 0
                kept = [word for word, drop in zip(words, gone.tolist()) if not drop] if gone.any() else words
                rows.append((b" ".join(kept).decode(), len(words), int(gone.sum())))
            yield pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    return without


def _keys_by_document(matched: DataFrame, roles: dict[str, int]) -> DataFrame:
    return matched.groupBy(F.col("id").alias("_own")).agg(
        *[F.collect_list(F.when(F.col("role") == role, F.col("key"))).alias(name) for name, role in roles.items()])


def drop_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 13,
                 part_bytes: int = 64 << 20) -> DataFrame:
    """The documents with `_passages`, a struct of `text`, `n_words` and `n_removed`.

    A word goes if it lies in `window` consecutive words of its document that
    also stand, in this order, in a document with a smaller id.  `text` is
    what is left, joined by single spaces; `n_words` counts the words before.

    Blocks of `(window + 1) // 2` words that follow each other without overlap
    are the anchors: every window contains a whole one.  All rolling blocks of
    all documents are looked up among them, and where one matches, the windows
    around it are compared, which finds repeats to their very ends.  Keys are
    dealt to parts of about `part_bytes` of text by hash.  A part holds each
    anchor once, however many documents share it, and reads the rest as a
    stream, so copies in any number fill no task.

    Ids are whole numbers.  Documents with the same id don't remove each
    other's words; one without an id comes last.  Texts that are null, empty
    or shorter than a window lose nothing, and a null text counts as empty.
    An empty table gives no rows.
    """
    block = (window + 1) // 2
    own = F.coalesce(docs[id_column].cast("long"), F.lit((1 << 63) - 1))
    texts = docs.select(own.alias("id"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // part_bytes
    anchors = _keys_by_document(
        _exchange(texts.mapInArrow(_anchors(window, block, parts), PACKED), parts, np.uint32), {"_held": HELD_AGAIN, "_asked": ASKED})
    # Both joins deal out the documents in the same way, so that Spark can do it once for both.
    around = docs.join(anchors, own == anchors["_own"]).select(own.alias("id"), docs[text_column].alias("text"), "_held", "_asked")
    repeats = _keys_by_document(
        _exchange(around.mapInArrow(_extensions(window, block, parts), PACKED), parts, np.uint64), {"_repeated": ASKED})
    return docs.join(repeats, own == repeats["_own"], "left").select(
        *[docs[name] for name in docs.columns], _without(window)(docs[text_column], F.col("_repeated")).alias("_passages"))
