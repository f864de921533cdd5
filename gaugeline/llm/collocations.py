"""Collocations: phrases whose words keep company more often than their parts suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .phrasecount import frequent_phrases
from .store import stored

#: A phrase is dropped if a longer one holds it this often, in hundredths.
COVERED = 80
#: All runs of two or more words inside a phrase, without the phrase itself.
_INSIDE = """flatten(transform(sequence(2, words - 1), s ->
    transform(sequence(1, words - s + 1), i -> array_join(slice(split(phrase, ' '), i, s), ' '))))"""


def _scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: ``l`` and ``r`` count the parts, ``score`` is two million times n / (l + r)."""
    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("tail", F.expr("substring(phrase, length(head) + 2)"))
    part = lambda column, n: counts.select("lang", F.col("phrase").alias(column), F.col("n").alias(n))
    counted = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
    # decimals, as the product may pass 64 bits
    score = F.expr("cast(n AS decimal(20, 0)) * 2000000 div (l + r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return counted.groupBy("lang", "phrase", "n").agg(weakest).select("lang", "phrase", "n", "weakest.l", "weakest.r", "weakest.score")


def collocations(docs: DataFrame, least: int = 30, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to four words of each language, by score.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored.  A null
    text is empty, a null language is ``und``.  Phrases that occur fewer than
    ``least`` times are left out, and so are those that mostly occur inside one
    longer phrase.  Repeated rows count again.  Equal scores are ordered by
    frequency, then by the phrase.  An empty table gives an empty result.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and
    ``r`` (those of its parts at the weakest cut), ``n`` (words of the
    language) and ``score``.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = stored(frequent_phrases(texts, least), "counts")
    phrases = counts.where("words > 1")
    longer = phrases.where("words > 2").select("lang", F.explode(F.expr(_INSIDE)).alias("phrase"), "n")
    around = longer.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    covered = F.expr(f"100 * cast(around AS decimal(20, 0)) >= {COVERED} * cast(n AS decimal(20, 0))")
    free = phrases.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).drop("around")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    first = _scores(free, counts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    words = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    return first.join(words, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
