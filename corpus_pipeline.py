"""From crawled documents to packed training sequences, in five written stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.llm.lines import drop_boilerplate
from claimlens.llm.packing import packed_documents
from claimlens.llm.quality import judged, quality_model
from claimlens.llm.secrets import redact_secrets
from claimlens.llm.simhash import one_per_group
from claimlens.storage import stored
from claimlens.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = quality_model(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged(docs, model).where("kept").select("doc.*")


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that their source repeats on many pages."""
    return drop_boilerplate(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each credential."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", drop_copies),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; each is written before the next one reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.lower().replace(" ", "_"))
    return docs
