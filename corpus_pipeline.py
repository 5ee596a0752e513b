"""Cleaning of a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which
is written as Parquet and read again as the next stage's ``docs``.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slowship.llm.decontamination import drop_contaminated
from slowship.llm.piece_codec import encode_documents
from slowship.llm.quality import keep_good
from slowship.llm.simhash import drop_near_duplicates
from slowship.llm.site_lines import drop_boilerplate
from slowship.llm.storage import written
from slowship.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that break a quality rule go."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lines that a source repeats on many of its documents go; the documents stay."""
    return drop_boilerplate(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold passages of the ``benchmark`` table go."""
    return drop_contaminated(docs, spark.read.parquet(table_path(root, "benchmark")))


def encoding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of every document that is left, and the text they stand for."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("SentencePiece encoding", encoding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
