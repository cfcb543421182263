"""The corpus pipeline: from raw documents to token ids ready for training.

`run(spark, tables_dir)` reads the `documents` table and applies the stages in order. Each
stage's result is written to the shared work folder and read back by the next, so a lost
executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterion.llm import bpe, mixing, quality_rules, repeated_lines, similar
from asterion.session import materialize, table_path
from asterion.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that fail a rule of the latest policy go."""
    return quality_rules.keep_passing(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Runs of lines that stand earlier in the corpus go; every document keeps its row."""
    cleaned = repeated_lines.without_repeats(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of similar documents, the one with the smallest id stays."""
    return similar.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's row as often as the mix of sources takes it."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each row's id, source and token ids."""
    return bpe.with_tokens(docs, bpe.read_vocabulary())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("repeated lines", remove_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table."""
    docs = read_table(spark, table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
