"""Secrets in text: assigned passwords and tokens, access keys, long hex runs,
and other strings that look randomly generated.

A run of letters and digits is tested for randomness in the encoding that it
seems to use: whether it uses the encoding's alphabet evenly, whether symbols of
the lower and upper half alternate as often as by chance, and whether
neighbours are correlated. Runs without a digit are also tested for the letter
pairs of written language, since long words use the alphabet too evenly to fail
otherwise. Ordinary names, paths and words fail at least one.
Among the many runs of a corpus some secrets would fail by chance, the more the
longer the list; the limit of each encoding and length class is therefore set so
that no more than a stated share of the runs called "not random" are secrets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelearn.llm.tables import text_or_empty


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    measured: int  # group whose length counts
    least: int


KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Kind("access", r"(AKIA[A-Z0-9]+)", 1, 18),
    Kind("hex", r"([0-9a-f]{16,})", 1, 16),
)
RANDOM = Kind("random", r"([A-Za-z0-9+/_-]{20,}={0,2})", 1, 20)

# Symbols of the encodings, in order.
HEX = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
ALPHANUMERIC = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"
LOWER = "abcdefghijklmnopqrstuvwxyz"
LETTERS = LOWER.upper() + LOWER

# The commonest pairs of letters in English, German, French and Spanish words.
PAIRS = tuple("""ac ad ai al an ar as at au be ca ce ch ci co da de di do ea ec ed ei el em en er es et eu ge ha he hi ho ht ic id
    ie il in io is it la le li ll ma me nd ne ng ni no ns nt oi on or os ou pa qu ra re ri ro rs sc se si so ss st su ta te th
    ti to tr ue un ur us ut ve""".split())
LENGTH_CLASSES = (32, 64, 128)  # upper ends; longer runs form the last class
FALSE_DISCOVERIES = 0.05
BINS_PER_DECADE = 10
SMALLEST_P = 1e-30


def _let(value: Column, use) -> Column:
    return F.get(F.transform(F.array(value), use), 0)


def found(text: Column, kind: Kind, rank: int) -> Column:
    """Matches of ``kind`` from the left as ``start, rank, end, kind, value``,
    places in characters. Matches that are too short still use up their text."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.measured))
    between = F.split(text, kind.pattern, -1)
    parts = F.arrays_zip(matches.alias("m"), values.alias("v"), between.alias("b"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["b"])
        end = start + F.length(part["m"])
        one = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                               F.lit(kind.name).alias("kind"), part["v"].alias("value")))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(F.length(part["v"]) >= kind.least, F.concat(state["out"], one))
                        .otherwise(state["out"]).alias("out"))

    return F.when(text.rlike(kind.pattern),
                  F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda s: s["out"])
                  ).otherwise(none)


def _tail(z: Column) -> Column:
    """P(|normal| > |z|) by a rational approximation that stays accurate (to
    about 1e-7 of its value) far out, where the limits lie."""
    def from_parts(x: Column, t: Column) -> Column:
        series = F.lit(0.17087277)
        for c in (-0.82215223, 1.48851587, -1.13520398, 0.27886807, -0.18628806, 0.09678418, 0.37409196, 1.00002368):
            series = c + t * series
        return t * F.exp(-x * x - 1.26551223 + t * series)

    return _let(F.abs(z) / 2 ** 0.5, lambda x: _let(1 / (1 + x / 2), lambda t: from_parts(x, t)))


def encoding(run: Column) -> Column:
    """Symbols of the narrowest encoding that ``run`` fits, or null if it has no
    letter. Runs without a digit have encodings of their own."""
    undigited = (F.when(run.rlike("^[a-z]+=*$"), LOWER).when(run.rlike("^[A-Z]+=*$"), LOWER.upper())
                 .when(run.rlike("^[A-Za-z]+=*$"), LETTERS).otherwise(LETTERS + "+/-_"))
    return (F.when(~run.rlike("[A-Za-z]"), F.lit(None)).when(~run.rlike("[0-9]"), undigited)
            .when(run.rlike("^[0-9a-f]+$"), HEX).when(run.rlike("^[0-9A-F]+$"), HEX.upper())
            .when(run.rlike("^[A-Z2-7]+=*$"), BASE32).when(run.rlike("^[0-9A-Za-z]+$"), ALPHANUMERIC).otherwise(BASE64))


def randomness(run: Column, alphabet: Column) -> Column:
    """Smallest of three p-values for ``run`` being random, times three."""
    def tests(rank: Column, size: Column) -> Column:
        n = F.size(rank).cast("double")
        squares = F.aggregate(F.sequence(F.lit(1), size.cast("int")), F.lit(0.0), lambda a, i: a + F.pow(
            F.size(F.filter(rank, lambda r: r == i)).cast("double"), F.lit(2.0)))
        uneven = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        centred = F.transform(rank, lambda r: r - (size + 1) / 2)

        def neighbours(value: Column) -> Column:
            # Sums over neighbours: their products, and how often they change sides.
            pairs = F.zip_with(F.slice(value, 1, F.size(value) - 1), F.slice(value, 2, F.size(value)), lambda a, b: a * b)
            return F.aggregate(pairs, F.struct(F.lit(0.0).alias("product"), F.lit(0.0).alias("changes")), lambda s, p: F.struct(
                (s["product"] + p).alias("product"), (s["changes"] + F.when(p < 0, 1.0).otherwise(0.0)).alias("changes")))

        def least(sums: Column) -> Column:
            z = F.array(F.greatest(uneven, F.lit(0.0)),  # only an uneven use counts against randomness
                        (sums["changes"] - (n - 1) / 2) / F.sqrt((n - 1) / 4),
                        sums["product"] * 12 / (size * size - 1) / F.sqrt(n - 1))
            return F.least(F.lit(1.0), 3 * F.array_min(F.transform(z, _tail)))

        return _let(_let(centred, neighbours), least)

    symbols = F.split(F.regexp_replace(run, "=", ""), "")
    return _let(F.transform(symbols, lambda c: F.instr(alphabet, c)), lambda rank: tests(rank, F.length(alphabet).cast("double")))


def wordlessness(run: Column) -> Column:
    """P-value for the letters of ``run`` having no more of ``PAIRS`` than by chance."""
    share = len(PAIRS) / 26 ** 2

    def test(letters: Column) -> Column:
        n = F.greatest(F.length(letters) - 1, F.lit(1))
        common = F.size(F.filter(F.sequence(F.lit(1), n), lambda i: F.substring(letters, i, 2).isin(*PAIRS)))
        return _tail(F.greatest((common - n * share) / F.sqrt(n * share * (1 - share)), F.lit(0.0)))

    return _let(F.lower(F.regexp_replace(run, "[^A-Za-z]+", "")), test)


def _p_value(run: Column, alphabet: Column) -> Column:
    """Smallest p-value for ``run`` being random, times the number of tests."""
    p = randomness(run, alphabet)
    return F.when(run.rlike("[0-9]"), p).otherwise(F.least(F.lit(1.0), p * 4 / 3, 4 * wordlessness(run)))


def _family(run: Column, alphabet: Column) -> Column:
    """Alphabet size and length class."""
    upper = F.lit("longer")
    for end in reversed(LENGTH_CLASSES):
        upper = F.when(F.length(run) <= end, F.lit(str(end))).otherwise(upper)
    return F.concat_ws(":", F.length(alphabet), upper)


def _tested(text: Column) -> Column:
    """Runs of ``text`` that have an encoding, with ``family`` and ``p``."""
    coded = F.transform(found(text, RANDOM, len(KINDS)), lambda r: r.withField("alphabet", encoding(r["value"])))
    return F.transform(F.filter(coded, lambda r: r["alphabet"].isNotNull()), lambda r: F.struct(
        *[r[f].alias(f) for f in ("start", "rank", "end", "kind")],
        _family(r["value"], r["alphabet"]).alias("family"), _p_value(r["value"], r["alphabet"]).alias("p")))


def limits(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """For each encoding and length class, the p-value up to which runs are
    called not random (Benjamini and Hochberg's rule over all runs of ``docs``).

    The p-values are counted in bins, so what reaches the driver is one number
    for each of at most 28 classes, whatever the size of the corpus.
    """
    level = F.ceil(F.log10(F.greatest(F.col("run.p"), F.lit(SMALLEST_P))) * BINS_PER_DECADE)
    bins = (docs.select(F.explode(_tested(text_or_empty(text))).alias("run"))
            .groupBy(F.col("run.family").alias("family"), level.alias("level")).agg(F.count(F.lit(1)).alias("n")))
    upto = F.sum("n").over(Window.partitionBy("family").orderBy("level"))
    total = F.sum("n").over(Window.partitionBy("family"))
    edge = F.pow(F.lit(10.0), F.col("level") / BINS_PER_DECADE)
    rows = (bins.select("family", edge.alias("edge"), (FALSE_DISCOVERIES * upto / total).alias("allowed"))
            .where("edge <= allowed").groupBy("family").agg(F.max("edge").alias("limit")).collect())
    return {r["family"]: r["limit"] for r in rows}


def scan(docs: DataFrame, text: str = "text", base: str = "base_spans", all_spans: str = "secret_spans") -> DataFrame:
    """``docs`` with two columns of spans: those of the fixed kinds, and all.

    A span is ``start, rank, end, kind`` with the end exclusive; spans are
    ordered by start and kind. A random-looking run counts where it touches no
    span of a fixed kind. Null and empty texts have no spans; repeated rows have
    the same ones.
    """
    limit = F.create_map(*[F.lit(x) for pair in ({"": 0.0} | limits(docs, text)).items() for x in pair])
    body = text_or_empty(text)
    fixed = F.array_sort(F.concat(*[F.transform(found(body, k, i), lambda s: s.dropFields("value"))
                                    for i, k in enumerate(KINDS)]))

    def counts(run: Column) -> Column:
        apart = ~F.exists(base, lambda b: (b["start"] < run["end"]) & (run["start"] < b["end"]))
        return apart & (run["p"] > F.coalesce(limit[run["family"]], F.lit(0.0)))

    random = F.transform(F.filter(_tested(body), counts), lambda r: r.dropFields("family", "p"))
    return docs.withColumn(base, fixed).withColumn(all_spans, F.array_sort(F.concat(base, random)))


def listed(spans_column: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans_column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans_column: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span, or group of overlapping spans, replaced by ``mark``."""
    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark)))
                        .otherwise(state["out"]).alias("out"))

    clean = F.aggregate(spans_column, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans_column) > 0, clean).otherwise(text)
