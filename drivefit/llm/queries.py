"""Each operator of this package applied to a folder of tables, one function per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefit.llm import embeddings, language, lines, mixing, passages, pieces, pii, quality, sharding, simhash


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many of them at least ten documents share, and the hash of the text without those."""
    kept = lines.dedupe_lines(_documents(spark, root).select("doc_id", "text"))
    return kept.select("doc_id", "_lines.n_lines", "_lines.n_dropped",
                       F.sha2(F.coalesce("_lines.text", F.lit("")), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words and how many words the mix to target weights takes from it."""
    return mixing.sample_copies(_documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(_documents(spark, root))


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its language, how sure that is, and its spans; a quarter of the documents is held out of training."""
    docs = _documents(spark, root)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.LanguageModel.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.detect(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its SentencePiece ids, their number, and whether they decode to the very same text."""
    coded = _documents(spark, root).select("doc_id", "text", pieces.encode("text").alias("ids"))
    return coded.select("doc_id", "ids", F.size("ids").alias("n_ids"), pieces.decode("ids").eqNullSafe(F.col("text")).alias("restored"))


def rule_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its measurements, the rules it fails as bits, and what the base and standard policies decide."""
    rows = quality.ledger(_documents(spark, root))
    base_failed = quality.BASE.rejects()
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & ~quality.STANDARD.rejects()).alias("kept"), "n_lines", "n_capitals", "failures")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its shard and place when eight shards hold equally many rows and equal texts stay together."""
    dealt = sharding.balanced_shards(_documents(spark, root))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per vector: its links, the smallest id among its near-duplicates, and whether it is the one to keep."""
    linked = embeddings.linked_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many e-mail and IP addresses, card and phone numbers it holds, and where all personal data is."""
    found = pii.personal_data(_documents(spark, root))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda s: s["kind"] != "secret")
    return found.select("doc_id", *[count(kind) for kind in pii.PATTERNS], F.sha2(pii.listed(fixed), 256).alias("base_sha256"),
                        pii.listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many are in passages that an earlier document holds, and the hash of the others."""
    found = passages.drop_repeats(_documents(spark, root).select("doc_id", "text"))
    return found.select("doc_id", "_passages.n_words", "_passages.n_removed", F.sha2("_passages.text", 256).alias("kept_sha256"))
