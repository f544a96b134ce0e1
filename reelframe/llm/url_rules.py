"""Block or allow URLs by rules: those given by hand, and those mined from labelled URLs.

Frequent combinations of URL tokens are mined together with the label of their URLs (FP-growth).
Those that point to one label reliably become rules, and an inverted index from token to rule
finds the rules whose tokens a URL has all of.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.common import packed, unpacked, written

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Marks the item of a transaction that is a label; no URL token starts with it.
LABEL = "="


def url_host(url: Column) -> Column:
    """Lower-case host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ASCII_UPPER, ASCII_LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: parts of host, path and parameter names, without mere numbers."""
    host = F.transform(F.split(url_host(url), r"\."), lambda t: F.concat(F.lit("host:"), t))
    path = F.transform(F.split(F.lower(url_path(url)), r"[^\p{L}\p{N}_-]+"), lambda t: F.concat(F.lit("path:"), t))
    names = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1)),
                        lambda t: F.concat(F.lit("name:"), F.lower(t)))
    return F.array_sort(F.array_distinct(F.filter(F.concat(host, path, names), lambda t: ~F.rlike(t, F.lit(r":[0-9]*$")))))


def given_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path`` to verdict) that fits, or null.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, _, start = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def covered(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs of a token set and a rule whose tokens it has all of.

    ``sets``: ``tokens`` (array); ``rules``: ``antecedent`` (array) and further columns.
    """
    index = rules.withColumn("token", F.explode("antecedent"))
    hits = sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    return (hits.groupBy("tokens", *rules.columns).count()
            .where(F.col("count") == F.size("antecedent")).drop("count"))


def mine_rules(labelled: DataFrame, least_support: float = 0.005, least_confidence: float = 0.95,
               least_lift: float = 1.1, least_urls: int = 20) -> DataFrame:
    """Rules from ``tokens`` and ``label``: ``antecedent``, ``verdict``, ``confidence``, ``support``.

    A rule's URLs must have its label ``least_lift`` times as often as all URLs, or it says nothing about them,
    and at least ``least_urls`` of them must be labelled, or it may be chance.
    A rule that a shorter one with the same verdict covers adds nothing and is left out.
    """
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(LABEL), "label"))).alias("items"))
    support = max(least_support, min(1.0, least_urls / max(1, items.count())))
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=least_confidence).fit(items)
    verdict = F.element_at("consequent", 1)
    rules = written(mined.associationRules.where(verdict.startswith(LABEL) & (F.col("lift") >= least_lift)).select(
        F.array_sort("antecedent").alias("antecedent"), F.substring(verdict, 2, 1 << 20).alias("verdict"),
        "confidence", "support"), "url-rules")
    shorter = rules.select("antecedent", F.col("verdict").alias("same"))
    longer = (covered(rules.select(F.col("antecedent").alias("tokens")), shorter)
              .where(F.size("antecedent") < F.size("tokens"))
              .select(F.col("tokens").alias("antecedent"), F.col("same").alias("verdict")).distinct())
    return rules.join(longer, ["antecedent", "verdict"], "left_anti")


def judge_urls(df: DataFrame, rules: dict[str, str], url: str = "url", default: str = "allow",
               least_support: float = 0.005, least_confidence: float = 0.95, label: str | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the given rule that fits best, else null) and ``verdict``.

    URLs that a given rule fits have its verdict.  ``label`` names a column with verdicts of some URLs, from
    which further rules are mined.  These judge all other URLs, labelled ones too: the most reliable rule that covers the URL decides, then the one seen most often, and
    ``default`` where there is none.  Nothing is mined from the given rules, since the URLs that they
    fit say nothing about others.  Null URLs and text without ``://`` have an empty host and path, and no tokens.
    """
    link = F.col(url)
    known = F.col(label) if label else F.lit(None).cast("string")
    rows = packed(df, host=url_host(link), path=url_path(link), tokens=url_tokens(link), label=known)
    rows = rows.withColumn("rule", given_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    rows = rows.withColumn("given", F.element_at(verdicts, F.col("rule")))
    if not label:
        return unpacked(rows, host="host", path="path", rule="rule", verdict=F.coalesce("given", F.lit(default)))
    rows = written(rows, "urls")
    mined = written(mine_rules(rows.where("label is not null"), least_support, least_confidence), "url-rules")
    open_sets = rows.where("given is null").select("tokens").distinct()
    best = F.max(F.struct("confidence", "support", "verdict"))
    # Written first, so that the join below can split the rows of one very common set.
    judged = written(covered(open_sets, mined).groupBy("tokens").agg(best.alias("best")), "url-sets")
    return unpacked(rows.join(judged, "tokens", "left"), host="host", path="path", rule="rule",
                    verdict=F.coalesce("given", "best.verdict", F.lit(default)))
