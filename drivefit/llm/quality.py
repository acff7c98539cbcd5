"""Quality rules as a ledger of failure bits that policies are applied to afterwards."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivefit.llm.batches import small_text_batches

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
BLANKS = " \t\n\x0b\x0c\r"

# Each rule is a condition on the measurements that a poor text meets.  A rule's place gives its bit; add new ones at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 0.5 * n_lines",
    "capitals": "n_capitals > 0.5 * word_chars",
    "short_words": "word_chars < 2.5 * n_words",
    "long_words": "word_chars > 12 * n_words",
}


def mask(*names: str) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in names)


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document that fails more than `tolerated` of them goes."""

    version: str
    rules: tuple[str, ...] = field(default_factory=lambda: tuple(RULES))
    tolerated: int = 0

    def rejects(self, failures: str = "failures") -> Column:
        return F.bit_count(F.col(failures).bitwiseAND(F.lit(mask(*self.rules)))) > self.tolerated


BASE = Policy("base-1", ("few_words", "repeated_words"))
STANDARD = Policy("standard-1")


def measure(text: str | None) -> tuple[int, ...]:
    """Words, lines, characters in words, symbols, capitals, repeated lines and words in repeated triples of a text.

    Words are runs of characters other than space and the control characters 9
    to 13.  A line counts as repeated if it has a word and equals an earlier
    line.  A word counts as repeated if one of the three-word windows over it
    is found twice or more in the text, the first time included.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = text.split("\n")
    seen: set[str] = set()
    repeated_lines = 0
    for line in lines:
        if line in seen:
            repeated_lines += bool(line.strip(BLANKS))
        else:
            seen.add(line)
    triples = list(zip(words, words[1:], words[2:]))
    repeated_words = 0
    if len(set(triples)) < len(triples):
        counts = Counter(triples)
        counted = 0  # words before this place are settled
        for k, triple in enumerate(triples):
            if counts[triple] > 1:
                repeated_words += k + 3 - max(counted, k)
                counted = k + 3
    return (len(words), len(lines), len(text) - sum(map(text.count, BLANKS)), len(data) - len(data.translate(None, SYMBOLS)),
            len(data) - len(data.translate(None, CAPITALS)),
            repeated_lines, repeated_words)


MEASURES = ("n_words", "n_lines", "word_chars", "n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words")


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, every measurement, and `failures`, one bit for each of `RULES` that it fails.

    Every rule is evaluated once over the whole text; policies and ablations
    then need only this table.  A null text is measured as an empty one.
    """
    small_text_batches()

    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES))

    rows = docs.select(F.col(id_column), measured(F.col(text_column)).alias("_measured")).select(id_column, "_measured.*")
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return rows.withColumn("failures", failures)


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: `failed` documents, and `freed`, those that would stay without the rule.

    `rows` is a ledger.  Documents with the same failures are counted first, so
    the table that rules are taken out of has at most one row for each pattern
    of bits.
    """
    patterns = rows.groupBy("failures").agg(F.count(F.lit(1)).alias("documents"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask(name)).cast("long").alias("bit")) for name in policy.rules]))
    each = patterns.select("failures", "documents", rules.alias("_rule")).select("failures", "documents", "_rule.*")
    own = F.col("failures").bitwiseAND(F.lit(mask(*policy.rules)))
    fails = own.bitwiseAND(F.col("bit")) != 0
    freed = fails & (F.bit_count(own) == policy.tolerated + 1)
    count = lambda condition: F.sum(F.when(condition, F.col("documents")).otherwise(0))
    return each.groupBy("rule").agg(count(fails).alias("failed"), count(freed).alias("freed"))
