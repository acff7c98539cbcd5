"""Mix the documents of several sources to target shares by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefit.llm.positions import with_positions
from drivefit.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split `total` by weight, no part above `most` times its size; what a full part can't take goes to the others."""
    targets = [0.0] * len(sizes)
    open_parts = [k for k, size in enumerate(sizes) if size]
    left = min(total, most * sum(sizes))
    while open_parts:
        unit = left / sum(weights[k] for k in open_parts)
        full = [k for k in open_parts if unit * weights[k] >= most * sizes[k]]
        for k in full or open_parts:
            targets[k] = most * sizes[k] if full else unit * weights[k]
            left -= targets[k]
        open_parts = [k for k in open_parts if k not in full] if full else []
    return targets


def sample_copies(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
                  weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    A document's size is its number of words.  Sources, by code point with
    null last, take the `weights` in turn, repeating, and share `share` times
    all words; see `share_out` for sources that reach `most` times their size.
    Within a source every document is expected `target / size of the source`
    times.  The running sum of these expectations, from small documents to
    large ones, is shifted by one random offset, and a document is taken once
    for each whole number that its stretch of the sum crosses: at most
    `ceil(most)` times, and taken words stay close to the target because
    neighbours have about the same size.

    Returns one row per row of `docs`: the id and source columns, `size`,
    `source_size`, `target` and `copies`.  Documents without words count for
    nothing but are still sampled.  Reruns agree.  Totals are gathered as one
    row per source.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    sized = scratch.store(docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    cycle = [weights[k % len(weights)] for k in range(len(totals))]
    targets = share_out([r["size"] for r in totals], cycle, share * sum(r["size"] for r in totals), most)
    plan, first = [], sum(r["rows"] for r in totals if r["source"] is None)
    for r, target in zip(totals, targets):
        null = r["source"] is None  # nulls come first in Spark's order
        plan.append((r["source"], r["size"], target, target / r["size"] if r["size"] else 0.0, 0 if null else first))
        first += 0 if null else r["rows"]
    sources = spark.createDataFrame(plan, "_source string, source_size long, target double, _rate double, _first long")
    ranked = with_positions(sized, ["source", "size", "id"], scratch).join(sources, F.expr("source <=> _source"))
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = lambda shift: F.floor((F.col("position") - F.col("_first") + shift) * F.col("_rate") + offset)
    return ranked.select(
        F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size", "target",
        (crossed(1) - crossed(0)).alias("copies"))


def mix(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
        **options) -> DataFrame:
    """The mixed corpus: each document as many times as `sample_copies` says, with the columns of `docs`.

    Rows that repeat an id are taken equally often, as often as any of them.
    """
    copies = sample_copies(docs, id_column, source_column, text_column, **options).where("copies > 0")
    taken = copies.groupBy(id_column).agg(F.max("copies").alias("_copies"))
    return docs.join(taken, id_column).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)
