"""Quality rules for documents: counted statistics, two fixed rules, and a
robust test for documents that are unlike the others of their kind.

The test fits, per language and source, the centre and covariance of the most
concentrated part of the statistic vectors (minimum covariance determinant) and
rejects documents whose Mahalanobis distance from that core is extreme. Junk in
the data cannot shift the estimates, since they rest on the core alone. The
fewer documents a source has, the more it is judged like its whole language, and
a small language like all documents.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelearn.llm.tables import lookup, stored, text_or_empty, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

# Statistics and the least standard deviation that each is given. Most are 0 in
# clean text, where any trace would otherwise lie infinitely far out; a line or
# phrase said twice is ordinary, a text strewn with symbols is not.
STATISTICS = {"word_length": 0.05, "symbols": 0.038, "duplicate_lines": 0.145, "repeated_words": 0.145}
CORE = 0.75  # share of a group's documents that the estimates rest on
CORE_SCALE = 1.486  # variance of four normal variables over that of their core
STEPS = 4  # concentration steps; each lowers the determinant
OWN_WEIGHT = 25  # documents in a core whose estimates count as much as those of the wider group
CUTOFF = 43.07 ** 0.5  # distance beyond which a document is rejected: chi-squared, 4 degrees of freedom, 1 in 10^8


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def repeated_words(word: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(word) - 3),
                         lambda i: F.xxhash64(F.get(word, i), F.get(word, i + 1), F.get(word, i + 2)))

    def places(pairs: Column) -> Column:
        # In (hash, place) order equal windows stand side by side.
        marked = F.transform(pairs, lambda p, j: F.when(
            (F.get(pairs, j - 1)["h"] == p["h"]) | (F.get(pairs, j + 1)["h"] == p["h"]), p["i"]))
        return F.array_sort(F.filter(marked, lambda i: i.isNotNull()))

    def covered(windows: Column) -> Column:
        pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.aggregate(_let(pairs, places), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                           lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
                           lambda a: a["n"])

    counted = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(word) >= 4, counted).otherwise(0).cast("long")


def statistics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The counted statistics of every whole text beside the columns ``keep``."""
    body = text_or_empty(text)
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    split = docs.select(*keep, words(body).alias("_words"), lines.alias("_lines"),
                        F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"))
    return split.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.size("_lines").alias("n_lines"))


def _vector() -> dict[str, Column]:
    """The statistics on scales where ordinary documents spread evenly."""
    def share(part: str, whole: str) -> Column:
        return F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / F.greatest(F.col(whole), F.lit(1)))))

    return {"word_length": F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)),
            "symbols": share("n_symbols", "word_chars"),
            "duplicate_lines": share("n_dup_lines", "n_lines"),
            "repeated_words": share("n_repeat_words", "n_words")}


def _with_factor(estimates: DataFrame) -> DataFrame:
    """Adds the Cholesky factor ``l_i_j`` of each group's covariance."""
    for i, a in enumerate(STATISTICS):
        for j, b in enumerate(list(STATISTICS)[:i + 1]):
            rest = F.col(f"cov_{b}_{a}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            estimates = estimates.withColumn(
                f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return estimates.drop(*[c for c in estimates.columns if c.startswith("cov_")])


def _distance() -> Column:
    """Squared Mahalanobis distance from ``mean_*``, by forward substitution."""
    solved: list[Column] = []
    for i, a in enumerate(STATISTICS):
        gap = F.col(a) - F.col(f"mean_{a}") - sum((F.col(f"l_{i}_{k}") * solved[k] for k in range(i)), F.lit(0.0))
        solved.append(gap / F.col(f"l_{i}_{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _moments(rows: DataFrame) -> DataFrame:
    pairs = [(a, b) for a, b in combinations_with_replacement(STATISTICS, 2)]
    return rows.groupBy("_group").agg(
        F.count("*").alias("n"), *[F.avg(a).alias(f"mean_{a}") for a in STATISTICS],
        *[(CORE_SCALE * F.covar_pop(a, b) + (STATISTICS[a] ** 2 if a == b else 0.0)).alias(f"cov_{a}_{b}") for a, b in pairs])


def core_estimates(rows: DataFrame) -> DataFrame:
    """Size, centre and covariance of each ``_group``'s core.

    The first core is the part nearest to the medians. Each further step takes
    the ``CORE`` share of documents nearest to the last estimates, which never
    raises the covariance determinant.
    """
    start = rows.groupBy("_group").agg(
        *[F.percentile_approx(a, 0.5, F.lit(1000)).alias(f"mean_{a}") for a in STATISTICS])
    nearest = stored(start.select("*", *[F.lit(1.0 if i == j else 0.0).alias(f"l_{i}_{j}")
                                         for i in range(len(STATISTICS)) for j in range(i + 1)]), "core_estimates")
    for _ in range(STEPS):
        near = rows.join(lookup(nearest), "_group").select("_group", *STATISTICS, _distance().alias("_distance"))
        limits = stored(near.groupBy("_group").agg(F.percentile_approx("_distance", CORE, F.lit(1000)).alias("_limit")), "core_limits")
        estimates = stored(_moments(near.join(lookup(limits), "_group").where("_distance <= _limit")), "core_estimates")
        nearest = _with_factor(estimates)
    return estimates


def blended(kinds: DataFrame, estimates: DataFrame) -> DataFrame:
    """``_kind`` with the estimates that its documents are judged by.

    ``kinds`` has ``_groups``: all documents, the language, the source within it.
    Each narrower group moves the estimates towards its own by a weight that
    grows steadily with its size, so no verdict turns on a size being reached.
    """
    values = [c for c in estimates.columns if c not in ("_group", "n")]
    for level in range(3):
        own = estimates.select(F.col("_group").alias("_own"), F.col("n").alias("_n"), *[F.col(c).alias(f"_own_{c}") for c in values])
        joined = kinds.join(lookup(own), F.get("_groups", F.lit(level)) == F.col("_own"), "left")
        weight = F.col("_n") / (F.col("_n") + OWN_WEIGHT)
        kinds = stored(joined.select("_groups", *[
            (F.coalesce(F.col(c) + weight * (F.col(f"_own_{c}") - F.col(c)), F.col(c)) if level else F.col(f"_own_{c}")).alias(c)
            for c in values]), "blended_estimates")
    return _with_factor(kinds.withColumn("_kind", F.get("_groups", F.lit(2))).drop("_groups"))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          source: str = "source") -> DataFrame:
    """One row per document: key, statistics, ``base_failed``, ``distance``, ``kept``.

    ``base_failed`` holds for texts under ``MIN_WORDS`` words or mostly made of
    repeated 3-word windows. Documents without a language form one of their own, and
    so do those of a language without a source. A null text counts as empty and
    fails. Repeated rows are judged alike. Documents that
    fail the fixed rules take no part in the estimates; if none passes, nothing
    is kept.
    """
    place = [F.col(lang).cast("string"), F.col(source).cast("string")]
    groups = F.array(F.lit("[]"), *[F.to_json(F.array(*place[:level])) for level in (1, 2)])
    counted = stored(
        statistics(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), groups.alias("_groups")), "_text", ("_key", "_groups"))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumns(_vector()), "statistics")
    passed = counted.where(~F.col("base_failed")).select(F.explode("_groups").alias("_group"), *STATISTICS)
    estimates = blended(counted.select("_groups").distinct(), core_estimates(passed))
    return (counted.withColumn("_kind", F.get("_groups", F.lit(2)))
            .join(lookup(estimates), "_kind", "left")
            .select(F.col("_key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", F.sqrt(_distance()).alias("distance"))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(False))))
