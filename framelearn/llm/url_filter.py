"""Filtering of URLs by host and path rules and, where no rule speaks, by
character models of accepted and rejected URLs.

Two variable-order Markov models give each character its probability after the
characters before it, blending longer and longer contexts. A URL's score is the
mean difference of its log-likelihoods under the two models. Every character's
share of the score depends only on the few characters that end with it, so
scores are worked out once per distinct character sequence and looked up.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelearn.llm.tables import lookup, stored

ORDER = 4  # characters of context
SMOOTHING = 2.0  # weight of the next shorter context, in observations
START = "\x02"


@dataclass(frozen=True)
class Rule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, else nulls."""
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
            for r in sorted(rules, key=lambda r: -len(r.name))]
    ordered = sorted(rules, key=lambda r: -len(r.name))

    def pick(attribute: str) -> Column:
        return F.coalesce(*[F.when(fit, getattr(r, attribute)) for fit, r in zip(fits, ordered)],
                          F.lit(None).cast("string"))

    return pick("name"), pick("verdict")


def unruled_part(url: Column, rules: Sequence[Rule]) -> Column:
    """``url`` without the words that rules name: labels of hosts and folders of
    paths, wherever they stand. Models of what is left can't repeat the rules."""
    named = {w for r in rules for w in (*r.host.split("."), *r.path.split("/")) if w}
    if not named:
        return url
    choice = "|".join(re.escape(w) for w in sorted(named))
    return F.regexp_replace(url, rf"(?i)(?<=[./])(?:{choice})(?=[./?#:]|$)", "")


def _sequences(url: Column) -> Column:
    """Every character of ``url`` with the ``ORDER`` characters before it.
    Digits count as one character, since numbers in URLs are mostly ids."""
    padded = F.concat(F.lit(START * ORDER), F.regexp_replace(url, "[0-9]", "0"))
    return F.transform(F.sequence(F.lit(1), F.length(padded) - ORDER),
                       lambda i: F.substring(padded, i, ORDER + 1))


def character_scores(urls: DataFrame) -> DataFrame:
    """``seq, score``: log-probability of the last character of each sequence
    under the accepted model minus that under the rejected one.

    ``urls`` has ``seqs`` (from ``_sequences``) and ``verdict`` (allow, block or
    null; null rows only name sequences that need a score).
    """
    counts = stored(urls.select(F.explode("seqs").alias("seq"), "verdict").groupBy("seq").agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"),
        F.count_if(F.col("verdict") == "block").alias("block")), "url_sequences")
    scored = counts.select("seq", *[F.lit(1.0 / 256).alias(f"p_{v}") for v in ("allow", "block")])
    for k in range(ORDER + 1):
        context, gram = F.substring("seq", ORDER + 1 - k, k), F.substring("seq", ORDER + 1 - k, k + 1)
        sums = [F.sum(v).alias(v) for v in ("allow", "block")]
        grams = counts.groupBy(gram.alias("_gram")).agg(*sums)
        contexts = grams.groupBy(F.substring("_gram", 1, k).alias("_context")).agg(
            F.sum("allow").alias("of_allow"), F.sum("block").alias("of_block"))
        scored = (scored.withColumns({"_gram": gram, "_context": context})
                  .join(grams, "_gram").join(contexts, "_context")
                  .select("seq", *[((F.col(v) + SMOOTHING * F.col(f"p_{v}")) / (F.col(f"of_{v}") + SMOOTHING))
                                   .alias(f"p_{v}") for v in ("allow", "block")]))
    return scored.select("seq", (F.log("p_allow") - F.log("p_block")).alias("score"))


def judge(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url",
          spare: float = 0.01) -> DataFrame:
    """One row per page: key, ``host, path, rule, verdict, score``.

    Pages that a rule allows or blocks train the two models, which see URLs without
    the words that the rules name. Half of the pages, by hash, train; the other half
    sets the limit: it lies below all but the share ``spare`` of accepted URLs. Where
    all but that share of the rejected ones end lower still, it lies midway, so that
    URLs unlike both go to the nearer side. Pages without a rule are blocked below
    the limit. All of them are allowed without accepted or rejected URLs to learn
    from, and where most rejected URLs score like accepted ones. A null URL or one without ``://`` has an empty host and path, no rule,
    and is scored like any other text (null as empty, which is allowed).
    Repeated rows are judged alike.
    """
    text = unruled_part(F.coalesce(F.col(url), F.lit("")), rules)
    host, path = host_of(F.col(url)), path_of(F.col(url))
    name, verdict = rule_for(host, path, rules)
    judged = pages.select(F.col(key), host.alias("host"), path.alias("path"), name.alias("rule"),
                          F.coalesce(verdict, F.lit("")).alias("_ruled"), text.alias("_text"))
    known = F.xxhash64("_text") % 2 == 0
    by_url = (judged.select("_text", "_ruled").distinct()
              .withColumn("seqs", F.when(F.length("_text") > 0, _sequences(F.col("_text")))))
    scores = stored(character_scores(by_url.select("seqs", F.when(known, F.col("_ruled")).alias("verdict"))),
                    "url_scores")
    scored = stored(by_url.select("_text", "_ruled", F.explode_outer("seqs").alias("seq"))
                    .join(lookup(scores), "seq", "left")
                    .groupBy("_text", "_ruled").agg(F.avg("score").alias("score")),
                    "url_judged")

    def quantile(verdict: str, share: float) -> Column:
        return F.percentile_approx(F.when(F.col("_ruled") == verdict, F.col("score")), F.lit(share), F.lit(10_000))

    accepted, rejected, typical = scored.where(~known).agg(
        quantile("allow", spare), quantile("block", 1 - spare), quantile("block", 0.5)).first()
    told_apart = accepted is not None and typical is not None and typical < accepted
    low = F.col("score") < min(accepted, (accepted + rejected) / 2) if told_apart else F.lit(False)
    return (judged.join(scored, ["_text", "_ruled"], "left")
            .select(key, "host", "path", "rule",
                    F.coalesce(F.nullif("_ruled", F.lit("")), F.when(low, "block").otherwise("allow")).alias("verdict"), "score"))
