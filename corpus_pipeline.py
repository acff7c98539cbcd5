"""From raw documents to token ids: language filter, shared lines, near-duplicates, source mix, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefit.llm import language, lines, mixing, pieces, simhash
from drivefit.llm.scratch import Scratch


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents whose languages are among those that the labelled documents teach.

    Documents without a letter go, as do those of which less than a quarter is
    in words that any learned language could use.  How many languages share a
    document doesn't matter.
    """
    model = language.LanguageModel.train(docs)
    found = docs.withColumn("_found", language.detect(model, "text"))
    return found.where("_found.lang <> 'und' AND _found.known >= 0.25").select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the lines that at least ten documents share; `n_chars` follows the text."""
    kept = lines.dedupe_lines(docs).withColumn("text", F.col("_lines.text"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def target_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take the documents of each source as often as its target weight asks."""
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts; documents taken several times come out several times."""
    coded = docs.withColumn("ids", pieces.encode("text"))
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_ids"))


STAGES = [
    ("language ID", known_language),
    ("line dedup", own_lines),
    ("SimHash near-dedup", one_of_each),
    ("source mix", target_mix),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next one reads it."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, root))
    return docs
