"""The corpus jobs as they run on a folder of tables: each reads whole tables and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asterion.llm import (
    bpe, fingerprints, language, licences, likelihood, mixing, near_vectors, quality_model, ranked_search,
    repeated_lines, similar,
)
from asterion.llm import quality_rules as rules
from asterion.session import table_path
from asterion.sources.tables import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of every document with the verdicts of the base and of the latest policy."""
    return rules.ledger(_documents(spark, tables_dir)).withColumns({
        "base_failed": ~rules.passes(rules.BASE), "kept": rules.passes(rules.LATEST_POLICY)})


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.taken_words(_documents(spark, tables_dir))


def encode_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's BPE ids and the text that they decode to, as digests."""
    return bpe.digests(_documents(spark, tables_dir), bpe.read_vocabulary())


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of an edited copy and of the next document."""
    return fingerprints.compare_with_edits(_documents(spark, tables_dir))


def join_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies."""
    return similar.groups(_documents(spark, tables_dir))


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the runs of lines that stand earlier in the corpus."""
    return repeated_lines.without_repeats(_documents(spark, tables_dir)).select("doc_id", "text")


def _remainder(divisor: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, by a divisor."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, from labels of two thirds of the ids; the others are held out."""
    described = quality_model.described(_documents(spark, tables_dir))
    labels = spark.read.parquet(table_path(tables_dir, "labels")).filter(_remainder(3) != 1)
    scored = quality_model.score(described, quality_model.learn(described, labels))
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the ids; the others are held out."""
    docs = _documents(spark, tables_dir)
    network = language.learn(docs.filter(_remainder(4) != 2))
    return language.predict(docs, network).select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def score_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pseudo-likelihood under a network trained on all of them."""
    docs = _documents(spark, tables_dir)
    counts = likelihood.word_counts(docs)
    vocabulary = likelihood.Vocabulary(likelihood.frequent_words(counts))
    return likelihood.score(docs, counts, vocabulary, likelihood.learn(docs, vocabulary))


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licences.scan(_documents(spark, tables_dir))


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return ranked_search.search(_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


def link_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's near duplicates and the group that they form."""
    return near_vectors.near_duplicates(read_table(spark, table_path(tables_dir, "embeddings")))
