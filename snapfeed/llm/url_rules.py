"""Judge URLs by fixed host rules and by rules mined from labelled URLs.

FP-growth finds the combinations of URL tokens that go with a block label. A rule
needs a fixed number of blocked pages, the same for any number of labelled ones.
It must also block clearly more of its pages than are blocked everywhere: among
many combinations some do so by chance. A rule is dropped when a part of its tokens already decides as surely. What remains
is matched by a join on each rule's rarest token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfeed.session import bounded_broadcast, materialize

BLOCKED = "label=block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The different tokens of a URL that can recur: host, its labels by place, path words, query keys.

    Numbers are left out: they name one page. A null URL has no tokens.
    """
    host, path = host_of(url), path_of(url)
    words = F.filter(F.split(path, "/"), lambda w: w.rlike(r"^[^0-9]+$"))
    suffix = F.regexp_extract(path, r"\.([A-Za-z]+)$", 1)
    query = F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&")
    tokens = F.concat(
        F.array(F.concat(F.lit("host="), host), F.concat(F.lit("sub="), F.substring_index(host, ".", 1)),
                F.concat(F.lit("site="), F.substring_index(host, ".", -2)), F.concat(F.lit("tld="), F.substring_index(host, ".", -1)),
                F.concat(F.lit("type="), suffix)),
        F.transform(words, lambda w: F.concat(F.lit("dir="), w)),
        F.transform(query, lambda q: F.concat(F.lit("key="), F.substring_index(q, "=", 1))),
    )
    return F.array_distinct(F.filter(F.coalesce(tokens, F.array().cast("array<string>")), lambda t: ~t.endswith("=")))


def _held_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, rule, confidence) for each rule whose tokens are all among the ``tokens`` of a row of ``sets``.

    Each rule is looked up by the token that the fewest rows hold, so that a
    common token meets only rules made of common tokens.
    """
    held = sets.select("tokens", F.explode("tokens").alias("token"))
    common = held.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    spread = rules.select(F.col("tokens").alias("rule"), "confidence", F.explode("tokens").alias("token"))
    keyed = spread.join(common, "token").groupBy("rule", "confidence").agg(F.min_by("token", F.struct("n", "token")).alias("token"))
    keyed, _ = bounded_broadcast(keyed)
    return held.join(keyed, "token").where(F.size(F.array_except("rule", "tokens")) == 0).select("tokens", "rule", "confidence")


def least_share(share: Column, n: Column, deviations: float) -> Column:
    """The lower end of Wilson's interval for a share seen in ``n`` rows, so many standard deviations wide on each side."""
    z2 = deviations**2
    spread = F.sqrt(share * (1 - share) / n + z2 / (4 * n * n))
    return (share + z2 / (2 * n) - deviations * spread) / (1 + z2 / n)


def mine_rules(labelled: DataFrame, min_pages: int = 5, min_confidence: float = 0.6, deviations: float = 3.0) -> DataFrame:
    """Token combinations that go with ``blocked`` in rows (url, blocked): (tokens, confidence).

    All rows count; rows with a null label are left out. A rule rests on at least
    ``min_pages`` blocked rows, however many rows there are, so the same evidence
    gives the same rule in a small table and in a large one. Its share of blocked
    rows must lie above that of all rows by ``deviations`` standard deviations; where
    the labels have nothing to do with the URLs, there is no rule.
    """
    baskets = materialize(labelled.where("blocked is not null").select(
        F.concat(url_tokens(F.col("url")), F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array().cast("array<string>"))).alias("items")
    ))
    total, blocked = baskets.agg(F.count(F.lit(1)), F.count_if(F.array_contains("items", BLOCKED))).first()
    if total < min_pages:
        return labelled.sparkSession.createDataFrame([], "tokens array<string>, confidence double")
    # The share is rounded up to whole rows; half a row less keeps it from passing min_pages.
    model = FPGrowth(minSupport=(min_pages - 0.5) / total, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.array_contains("consequent", BLOCKED))
    pages = F.col("support") * total / F.col("confidence")
    found = found.where(least_share(F.col("confidence"), pages, deviations) > blocked / total)
    rules = materialize(found.select(F.array_sort("antecedent").alias("tokens"), "confidence"))
    shorter = _held_rules(rules, rules).where("rule <> tokens").groupBy("tokens").agg(F.max("confidence").alias("sure"))
    return rules.join(shorter, "tokens", "left").where("sure is null or sure < confidence").select("tokens", "confidence")


def fixed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the rules (``host/path``, verdict) that fits, as a struct (rule, verdict); else null.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    fits = None
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, _, rest = rule.partition("/")
        match = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(match, value) if fits is None else fits.when(match, value)
    return fits if fits is not None else F.lit(None).cast("struct<rule string, verdict string>")


def judge_urls(
    pages: DataFrame,
    fixed: Sequence[tuple[str, str]],
    mined: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """(id, host, path, rule, verdict, confidence) for each row of ``pages``.

    A fixed rule decides where one fits. Elsewhere the URL is blocked if it holds
    all tokens of a mined rule (tokens, confidence), whose confidence is given, and
    allowed if not; a null URL fits no rule and is allowed.
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), url_tokens(url).alias("tokens"))
    surest = _held_rules(parts.select("tokens").distinct(), mined).groupBy("tokens").agg(F.max("confidence").alias("confidence"))
    judged = parts.join(surest, "tokens", "left").withColumn("fixed", fixed_rule(F.col("host"), F.col("path"), fixed))
    mined_verdict = F.when(F.isnotnull("confidence"), "block").otherwise("allow")
    return judged.select(
        F.col("id").alias(id_col), "host", "path", F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", mined_verdict).alias("verdict"), "confidence",
    )
