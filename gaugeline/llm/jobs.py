"""Jobs over the text tables: each takes ``(spark, folder)`` and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .collocations import collocations
from .exactdup import exact_duplicates
from .language import fit_language, predict_language
from .neardup import near_duplicates
from .packing import pack_documents
from .pieces import decode_ids, encode_texts, read_pieces
from .quality import fit_quality, score_quality
from .qualityrules import judge_quality
from .store import fold_of, read_table
from .toxicity import fit_toxicity, grade_toxicity
from .urlrules import Rule, judge_urls
from .vectordup import near_vectors

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the documents; the rest is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = fold_of("doc_id", 3) == 1
    model = fit_language(docs.where(~held_out))
    guess = predict_language(docs.select("doc_id", "text"), model)
    return guess.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels; the rest is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 4) == 2
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, with the length and digest of the text they decode to."""
    pieces = read_pieces(tokenizer_file("piece_bpe_32k.model"))
    whole = decode_ids(encode_texts(read_table(spark, folder, "documents"), pieces), pieces)
    return whole.select(
        "doc_id", "ids", F.length("decoded").cast("bigint").alias("decoded_chars"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL.

    A URL's path ends in the number of the document the page was made into;
    pages of low-quality documents count as blocked when rules are mined.
    """
    pages = read_table(spark, folder, "pages")
    number = F.regexp_extract("url", r"://[^/?#]*/\w+/(\d+)", 1).try_cast("bigint")
    marks = read_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 0).alias("blocked"))
    labels = pages.select("page_id", number.alias("doc_id")).join(marks, "doc_id")
    return judge_urls(pages, labels, URL_RULES)


def filter_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document and the verdict of the adaptive rules."""
    return judge_quality(read_table(spark, folder, "documents"))


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity, grade and verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return grade_toxicity(docs, model).select("doc_id", "severity", "grade", "toxic")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their place in training sequences of 1024 tokens, encoded as the tokenizer does by default."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), control=True)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicate texts of every document, and whether it is the one kept."""
    return near_duplicates(read_table(spark, folder, "documents"))


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def group_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and whether it is the one kept."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
