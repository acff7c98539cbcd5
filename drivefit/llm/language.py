"""Label the language of texts and of the spans within mixed-language texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivefit.llm.batches import small_text_batches
from drivefit.llm.mixing import share_out

BUCKETS = 1 << 15
# ASCII as the model sees it: small letters, everything else a space.
FOLDED = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint8)
SLICE = 1 << 20

# Scripts by their ranges of code points, in steps of 64.  Ranges of one script share a row.
SCRIPTS = (
    ("Latin", (0x0040, 0x007F), (0x00C0, 0x024F), (0x1E00, 0x1EFF)), ("Greek", (0x0340, 0x03FF), (0x1F00, 0x1FFF)),
    ("Cyrillic", (0x0400, 0x053F)), ("Armenian", (0x0540, 0x057F)), ("Hebrew", (0x05C0, 0x05FF)), ("Arabic", (0x0600, 0x06FF), (0x0740, 0x077F)),
    ("Devanagari", (0x0900, 0x097F)), ("Bengali", (0x0980, 0x09FF)), ("Gurmukhi", (0x0A00, 0x0A7F)), ("Gujarati", (0x0A80, 0x0AFF)),
    ("Oriya", (0x0B00, 0x0B7F)), ("Tamil", (0x0B80, 0x0BFF)), ("Telugu", (0x0C00, 0x0C7F)), ("Kannada", (0x0C80, 0x0CFF)),
    ("Malayalam", (0x0D00, 0x0D7F)), ("Sinhala", (0x0D80, 0x0DFF)), ("Thai", (0x0E00, 0x0E7F)), ("Lao", (0x0E80, 0x0EFF)),
    ("Tibetan", (0x0F00, 0x0FFF)), ("Myanmar", (0x1000, 0x107F)), ("Georgian", (0x1080, 0x10FF)), ("Ethiopic", (0x1200, 0x13BF)),
    ("Khmer", (0x1780, 0x17FF)), ("Kana", (0x3040, 0x30FF)), ("Han", (0x3400, 0x9FFF)), ("Hangul", (0x1100, 0x11FF), (0xAC00, 0xD7FF)),
)
# Signs and punctuation between the scripts, which tell nothing.
SIGNS = ((0x0000, 0x003F), (0x0080, 0x00BF), (0x0280, 0x033F), (0x0580, 0x05BF), (0x2000, 0x303F), (0xD800, 0xFFFF))
SCRIPT_BITS = 32


def _block_bits() -> np.ndarray:
    """For every 64 code points up to 0xFFFF the bit of their script; all scripts without a row share the last bit."""
    bits = np.full(1024, 1 << len(SCRIPTS), np.uint32)
    for k, (_, *ranges) in enumerate(SCRIPTS):
        for first, last in ranges:
            bits[first >> 6:(last >> 6) + 1] = 1 << k
    for first, last in SIGNS:
        bits[first >> 6:(last >> 6) + 1] = 0
    return bits


BLOCK_BITS = _block_bits()
# By the first byte of a character of one or two bytes in UTF-8.
LEAD_BITS = np.array([BLOCK_BITS[1] if 97 <= c <= 122 else BLOCK_BITS[c & 31] if 0xC2 <= c <= 0xDF else 0 for c in range(256)], np.uint32)


def _script_bits(data: np.ndarray) -> np.ndarray:
    """At the first byte of every letter in folded text the bit of its script, elsewhere 0."""
    bits = LEAD_BITS[data]
    long = np.flatnonzero((data >> 4) == 0xE)
    if len(long):
        following = data[np.minimum(long + 1, len(data) - 1)]
        bits[long] = BLOCK_BITS[(data[long] & 15).astype(np.int64) << 6 | following & 63]
    return bits


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes around every position of folded text."""
    padded = np.concatenate([[32], data, [32]]).astype(np.uint32)
    mixed = (padded[:-2] * 0x9E3779B1 + padded[1:-1] * 0x85EBCA6B + padded[2:] * 0xC2B2AE35).astype(np.uint32)
    return (mixed ^ (mixed >> 15)) * np.uint32(0x2C1B3C6D) >> np.uint32(17)


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of letters in folded text."""
    letter = np.concatenate([[False], data != 32, [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    return edges[::2], edges[1::2]


def _training_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of byte triples (bucket >= 0) and of words in each script (-1 - bit) by language."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = FOLDED[np.frombuffer((text.as_py() or "").encode(), np.uint8)]
            counts = totals.setdefault(lang, np.zeros(BUCKETS + SCRIPT_BITS, np.int64))
            for at in range(0, len(data), SLICE):
                part = data[at:at + SLICE]
                counts[:BUCKETS] += np.bincount(_grams(part)[part != 32], minlength=BUCKETS)
                starts, _ = _words(part)
                if len(starts):
                    seen = np.bitwise_or.reduceat(_script_bits(part), starts)
                    counts[BUCKETS:] += (seen[:, None] >> np.arange(SCRIPT_BITS, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
    for lang, counts in totals.items():
        held = np.flatnonzero(counts)
        names = pa.array([lang] * len(held), pa.string())
        yield pa.RecordBatch.from_arrays([names, pa.array(held), pa.array(counts[held])], names=["lang", "bucket", "n"])


class LanguageModel:
    """Log-probabilities of byte triples by language, and the scripts each language uses."""

    def __init__(self, langs: list[str], weights: np.ndarray, scripts: np.ndarray):
        self.langs, self.weights, self.scripts = langs, weights, scripts

    @classmethod
    def train(cls, docs: DataFrame, text_column: str = "text", lang_column: str = "lang", key_column: str = "doc_id",
              max_docs: int = 20_000) -> LanguageModel:
        """Learn from the labelled documents, or from a sample of about `max_docs` of them.

        The sample is drawn by a hash of the keys in each language.  Languages
        share it equally, and what a rare one can't fill goes to the others,
        so every labelled language is learned however large the rest is.
        """
        small_text_batches()
        labelled = docs.where(F.col(lang_column).isNotNull())
        drawn_by = F.xxhash64(key_column)
        held = labelled.groupBy(lang_column).agg(F.count(F.lit(1)).alias("n"), F.min(drawn_by).alias("first")).collect()
        parts = share_out([r["n"] for r in held], [1] * len(held), max_docs, 1)
        # The lowest hash of a language is always drawn, so that none is left out when there are very many.
        limits = [(r[lang_column], max(r["first"], min((1 << 63) - 1, int(part / r["n"] * (1 << 64)) - (1 << 63))))
                  for r, part in zip(held, parts)]
        drawn = labelled.join(F.broadcast(docs.sparkSession.createDataFrame(limits, "_lang string, _limit long")),
                              (F.col(lang_column) == F.col("_lang")) & (drawn_by <= F.col("_limit")), "left_semi")
        counts = (drawn.select(lang_column, text_column).mapInArrow(_training_counts, "lang string, bucket long, n long")
                  .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
        langs = sorted(counts["lang"].unique())
        table = np.zeros((BUCKETS + SCRIPT_BITS, len(langs)))
        table[counts["bucket"], np.searchsorted(langs, counts["lang"])] = counts["n"]
        if not langs:
            return cls([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.uint32))
        grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
        weights = np.log(grams / grams.sum(axis=0))
        uses = scripts > 0.001 * scripts.sum(axis=0)
        return cls(langs, (weights - weights.mean(axis=1, keepdims=True)).astype(np.float32),
                   (uses * (1 << np.arange(SCRIPT_BITS, dtype=np.uint32))[:, None]).sum(axis=0).astype(np.uint32))

    def word_scores(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and score by language of every word of folded text.

        Only languages that use all scripts of a word are candidates for it; a
        word without a candidate has no say.
        """
        starts, ends = _words(data)
        scores = np.zeros((len(starts), len(self.langs)), np.float32)
        at = 0
        while at < len(starts):  # by slices of the text, so that long texts need little memory
            upto = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE)))
            first, last = starts[at], ends[upto - 1]
            part = data[first:last]
            each = self.weights[_grams(part)]
            each[part == 32] = 0
            own = starts[at:upto] - first
            seen = np.bitwise_or.reduceat(_script_bits(part), own)
            fits = (seen[:, None] & ~self.scripts[None, :]) == 0
            sums = np.where(fits, np.add.reduceat(each, own, axis=0), np.float32(-50))
            scores[at:upto] = np.where(fits.any(axis=1, keepdims=True), sums, 0)
            at = upto
        return starts, ends, scores


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi: the label of every word, so that scores less `penalty` for each change of label are highest."""
    best = int(scores.sum(axis=0, dtype=np.float64).argmax())
    lead = np.cumsum(scores - scores[:, best:best + 1], axis=0, dtype=np.float64)
    lowest = np.minimum(np.minimum.accumulate(lead, axis=0), 0)
    lowest = np.concatenate([np.zeros((1, lead.shape[1])), lowest[:-1]])
    if (lead - lowest).max(initial=0) <= penalty:
        # No stretch gains more in another language than the change to it costs.
        return np.full(len(scores), best)
    total = scores[0].tolist()
    back: list[list[int]] = []
    for row in scores[1:].tolist():
        top = max(range(len(total)), key=total.__getitem__)
        limit = total[top] - penalty
        back.append([k if held >= limit else top for k, held in enumerate(total)])
        total = [max(held, limit) + own for held, own in zip(total, row)]
    labels = [max(range(len(total)), key=total.__getitem__)]
    for choice in reversed(back):
        labels.append(choice[labels[-1]])
    return np.array(labels[::-1])


def label_text(model: LanguageModel, text: str | None, penalty: float) -> tuple[str, float, list[dict]]:
    """Language, score and spans of one text; see `detect`."""
    if not text or not model.langs or not _has_letter(text):
        return "und", 0.0, []
    raw = np.frombuffer(text.encode(), np.uint8)
    starts, ends, scores = model.word_scores(FOLDED[raw])
    labels = best_labels(scores, penalty)
    letters = (ends - starts).astype(np.float64)
    share = np.bincount(labels, letters, len(model.langs))
    best = int(share.argmax())
    evidence = np.bincount(labels, letters * scores.any(axis=1), len(model.langs))[best]
    turns = np.flatnonzero(np.diff(labels)) + 1
    cuts = [0, *starts[turns].tolist(), len(raw)]
    if len(text) != len(raw) and len(turns):
        before = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        cuts = before[cuts].tolist()
    cuts[-1] = len(text)
    spans = [{"start": a, "end": b, "lang": model.langs[labels[k]]} for a, b, k in zip(cuts, cuts[1:], [0, *turns.tolist()])]
    return model.langs[best], float(evidence / letters.sum()), spans


def known_share(model: LanguageModel, text: str | None) -> float:
    """Share of a text's letters that are in words which some learned language could use, 0 to 1."""
    if not text or not model.langs or not _has_letter(text):
        return 0.0
    data = FOLDED[np.frombuffer(text.encode(), np.uint8)]
    starts, ends = _words(data)
    letters = ends - starts
    seen = np.bitwise_or.reduceat(_script_bits(data), starts)
    known = np.zeros(len(starts), bool)
    for used in np.unique(model.scripts):
        known |= (seen & ~used) == 0
    return float(letters[known].sum() / letters.sum())


def detect(model: LanguageModel, text: str, penalty: float = 12.0) -> Column:
    """Struct of `lang`, `score`, `spans` and `known` of a text column.

    Every word is scored in the languages that use its script, and the best
    sequence of labels, at a cost of `penalty` for each change of language,
    cuts the text into `spans` (`start`, `end`, `lang`; code points, end
    exclusive).  `lang` is the label of most letters and `score` their share,
    0 to 1, without letters of scripts that no learned language uses.  `known`
    is the share of letters in words that any learned language could use,
    whichever label they got.  A text that is null or has no letter is `und`
    with score 0, no spans and nothing known.
    """
    small_text_batches()
    shared = model

    @F.pandas_udf("lang string, score double, spans array<struct<start: int, end: int, lang: string>>, known double")
    def labelled(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(*label_text(shared, t, penalty), known_share(shared, t)) for t in texts],
                            columns=["lang", "score", "spans", "known"])

    return labelled(F.col(text))
