"""URL filtering by host rules and, where none fits, by character models.

URLs that a rule allows or blocks train two smoothed variable-order Markov
models.  Another URL is blocked if the blocked URLs' model explains its
characters better, by more than a margin that few allowed URLs reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.session import materialize

#: Characters a context has at most.
ORDER = 2
#: Weight of the shorter context in a longer one's distribution, in observations.
PRIOR = 5.0
#: Signs that keep their own class; digits share one and so does all else.
SIGNS = "abcdefghijklmnopqrstuvwxyz0-_./?&=#%:~+"
#: Classes of characters: the signs above, the marks of start and end, and "other".
CLASSES = len(SIGNS) + 3
#: What a rule does with a URL.
SIDES = ("block", "allow")


def host_of(url: Column) -> Column:
    """Text from the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffixes(host: Column) -> Column:
    """The host itself and all its parent domains."""
    parts = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, action`` of the longest rule that fits each URL; URLs without one are left out."""
    fits = (urls.select("url", "path", F.explode(_suffixes(F.col("host"))).alias("rule_host"))
            .join(rules, "rule_host").where(F.startswith("path", "rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = fits.groupBy("url").agg(F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), "action")).alias("best"))
    return best.select("url", "best.rule", "best.action")


def _steps(urls: DataFrame) -> DataFrame:
    """A row per character of each URL, with the two before it; each URL ends with a mark."""
    other = r"[^a-z0\-_./?&=#%:~+]"
    text = F.regexp_replace(F.regexp_replace(F.lower("url"), "[0-9]", "0"), other, "*")
    text = F.concat(F.lit("^" * ORDER), text, F.lit("$"))
    grams = F.transform(F.sequence(F.lit(1), F.length(text) - ORDER), lambda i: F.substr(text, i, F.lit(ORDER + 1)))
    return urls.select("*", F.explode(grams).alias("gram"))


def _model(needed: DataFrame, counts: DataFrame) -> DataFrame:
    """``gram, ratio``: log-likelihood of its last character under the blocked model less the allowed one.

    ``counts`` says how often each gram occurs in blocked and in allowed URLs.
    A context's counts are smoothed by the distribution of the context one
    character shorter, so an unseen context falls back to the longest seen one.
    """
    grams = needed.withColumns({f"p_{side}": F.lit(1.0 / CLASSES) for side in SIDES})
    for k in range(ORDER + 1):
        context, tail = F.substring("gram", ORDER + 1 - k, k), F.right("gram", F.lit(k + 1))
        seen = counts.groupBy(tail.alias("tail")).agg(*(F.sum(s).alias(s) for s in SIDES))
        totals = counts.groupBy(context.alias("context")).agg(*(F.sum(s).alias(f"all_{s}") for s in SIDES))
        grams = (grams.withColumns({"tail": tail, "context": context})
                 .join(seen, "tail", "left").join(totals, "context", "left")
                 .select("gram", *(((F.coalesce(s, F.lit(0)) + PRIOR * F.col(f"p_{s}"))
                                    / (F.coalesce(f"all_{s}", F.lit(0)) + PRIOR)).alias(f"p_{s}") for s in SIDES)))
    return grams.select("gram", F.log(F.col("p_block") / F.col("p_allow")).alias("ratio"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], wrongly_blocked: float = 0.01) -> DataFrame:
    """Judge every page's URL: ``page_id, host, path, rule, verdict, score``.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  Each
    rule is (host, path, ``allow`` or ``block``); it fits the host and its
    subdomains where the URL's path begins with the rule's, and the longest
    rule wins.  Other URLs are blocked if their ``score``, the mean difference
    of log-likelihoods per character, lies above zero and above the share
    ``1 - wrongly_blocked`` of allowed URLs.

    Each distinct URL is judged once.  The model has CLASSES ** (ORDER + 1) rows
    at most, whatever the number of URLs, and is therefore broadcast.  A null URL counts as empty.  Without
    allowed or without blocked URLs to learn from, URLs without a rule are
    allowed.  Repeated rows give repeated results; an empty table an empty one.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    urls = rows.select("url").distinct().withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = ruled(urls, spark.createDataFrame(rules, "rule_host string, rule_path string, action string"))
    steps = _steps(urls.select("url"))
    counts = materialize(_steps(judged).groupBy("gram").agg(
        *(F.count(F.when(F.col("action") == side, 1)).alias(side) for side in SIDES)), "url_filter")
    model = materialize(_model(steps.select("gram").distinct(), counts), "url_filter")
    scores = steps.join(F.broadcast(model), "gram").groupBy("url").agg(F.avg("ratio").alias("score"))
    known = materialize(scores.join(judged, "url", "left"), "url_filter")
    high, blocked = known.agg(
        F.percentile_approx(F.when(F.col("action") == "allow", F.col("score")), 1 - wrongly_blocked, 10000),
        F.count(F.when(F.col("action") == "block", 1))).first()
    worse = F.col("score") > max(0.0, high) if blocked and high is not None else F.lit(False)
    verdicts = known.select("url", "rule", F.coalesce("action", F.when(worse, "block").otherwise("allow")).alias("verdict"), "score")
    return rows.join(verdicts, "url").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule", "verdict", "score")
