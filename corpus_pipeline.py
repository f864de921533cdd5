"""Turn raw documents into packed training sequences.

Each stage gets what the one before it kept: toxic documents go first, then
those of low quality, then all but one of each group of near-duplicates; the
rest is packed.  Every stage's result is written as Parquet and read back, so
a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.jobs import tokenizer_file
from gaugeline.llm.neardup import near_duplicates
from gaugeline.llm.packing import pack_documents
from gaugeline.llm.quality import Settings as QualitySettings
from gaugeline.llm.quality import fit_quality, score_quality
from gaugeline.llm.store import read_table, rows_with, stored
from gaugeline.llm.toxicity import fit_toxicity, grade_toxicity


def _wrapped(docs: DataFrame) -> DataFrame:
    """Texts with their other columns in a struct, so that columns added by a model replace none of them."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "text")


def _unwrapped(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select([F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    graded = grade_toxicity(_wrapped(docs), fit_toxicity(docs, read_table(spark, sf_dir, "labels")))
    return _unwrapped(graded.where("NOT toxic"), docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the cutoff."""
    scored = score_quality(_wrapped(docs), fit_quality(docs, read_table(spark, sf_dir, "labels")))
    return _unwrapped(scored.where(scored["score"] >= QualitySettings().cutoff), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest ``doc_id``.

    A ``doc_id`` can be null or repeated, so every row gets a key of its own.
    The keys are stored, as they would differ if they were computed again.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "group_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("group_id").agg(F.min(order).alias("first"))
    return rows_with(rows, stored(first.select("first.row"), "kept"), "row").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their places in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
