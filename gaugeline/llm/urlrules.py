"""URL filters: explicit host and path rules, then rules mined from labelled pages.

FP-growth finds combinations of URL tokens that go with blocked pages.  Rules
below the confidence or support limits are pruned.  A page is matched through
an index from each rule's rarest token, so it only meets rules that share one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import stored

BLOCKED = "=block"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class Settings:
    #: Share of labelled pages that a rule must cover, and share of these that must be blocked.
    support: float = 0.002
    #: Labelled pages that a rule must cover at least, so that small tables give no chance rules.
    least_pages: int = 20
    confidence: float = 0.6


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to a slash, question mark or hash; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), LETTERS, LETTERS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``(length, rule, verdict)`` of the longest rule that fits, or null."""
    fits = []
    for r in rules:
        own = F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        fits.append(F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), own))
    return F.array_max(F.array(*fits)) if fits else F.expr("CAST(NULL AS struct<length int, rule string, verdict string>)")


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """Distinct host labels, path words and query keys of a URL; numbers are left out."""
    named = lambda tag, parts: F.transform(parts, lambda x: F.concat(F.lit(tag), x))
    query = F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), 1)
    every = F.concat(named("h:", F.split(host, r"\.")), named("p:", F.split(F.lower(path), r"[/.]")), named("q:", F.coalesce(query, F.array())))
    return F.array_distinct(F.filter(every, lambda x: ~x.rlike(r"^..\d*$")))


def mine_rules(pages: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``(tokens, anchor, confidence)`` of token combinations that go with blocked pages.

    ``pages`` has ``tokens`` and ``blocked``; rows with a null in either are
    left out.  Combinations that contain a shorter rule are kept, as they do
    no harm.  Without blocked pages there are no rules.
    """
    known = pages.where("tokens IS NOT NULL AND blocked IS NOT NULL")
    basket = F.when(F.col("blocked"), F.concat("tokens", F.array(F.lit(BLOCKED)))).otherwise(F.col("tokens"))
    baskets = stored(known.select(basket.alias("items")), "baskets")
    support = min(1.0, max(settings.support, settings.least_pages / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=settings.confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0] == BLOCKED)
    rules = stored(found.select(F.col("antecedent").alias("tokens"), "confidence"), "rules")
    often = baskets.select(F.explode("items").alias("token")).groupBy("token").count()
    each = rules.select("tokens", "confidence", F.explode("tokens").alias("token")).join(often, "token")
    return each.groupBy("tokens", "confidence").agg(F.min_by("token", "count").alias("anchor"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: tuple[Rule, ...], settings: Settings = Settings()) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``labels`` has ``(page_id, blocked)``.  Explicit rules come first; a page
    that none fits is blocked if a mined rule matches and allowed otherwise.
    A null URL, or one without ``://``, has an empty host and path and is
    allowed.  Pages with the same URL have the same verdict, whatever their
    ``page_id``; other columns are ignored.
    """
    read = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = labels.where("blocked IS NOT NULL").groupBy("page_id").agg(F.max("blocked").alias("blocked"))
    tokens = url_tokens(F.col("host"), F.col("path"), F.col("url"))
    split = read.select("page_id", "host", "path", tokens.alias("tokens"))
    mined = stored(mine_rules(split.join(known, "page_id"), settings), "mined")
    indexed = mined.select(F.col("anchor").alias("token"), F.col("tokens").alias("needed"))
    open_pages = read.where(matching_rule(F.col("host"), F.col("path"), rules).isNull()).select("url", tokens.alias("tokens")).distinct()
    met = open_pages.select("url", "tokens", F.explode("tokens").alias("token")).join(indexed, "token")
    blocked = met.where(F.size(F.array_except("needed", "tokens")) == 0).select("url", F.lit(True).alias("mined")).distinct()
    judged = read.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules)).join(blocked, "url", "left")
    by_method = F.when(F.col("mined"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", by_method).alias("verdict"))
