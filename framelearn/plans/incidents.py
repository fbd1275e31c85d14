"""Police incident reports: category profiling and indexing, text features,
word vectors, a bag-of-words classifier and a lossless delimited-text round trip.

``incident_reports`` has one row per offence; one report (``incident_id``) can
have several rows and some rows repeat exactly, so no job relies on a key.
Descriptions are free text: mixed case, URLs, HTML entities, accents,
Korean words, tabs and newlines, blanks and nulls.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelearn.operators import models, profile, sampling
from framelearn.operators import text as tx
from framelearn.plans.common import JobResult
from framelearn.session import job_dir
from framelearn.sources.delimited import read_delimited, write_delimited
from framelearn.sources.tables import read_table

TABLE = "incident_reports"
# Stop words removed from incident word tokens; they replace any default list.
STOP_WORDS = ["http", "https", "amp", "rt", "t", "c", "the"]
VOCAB_SIZE = 10000
MIN_DF = 5
HASH_BUCKETS = 20
FIT_BEFORE = "2017-01-01"


def load(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, TABLE)


def described(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows with a description; null descriptions are left out."""
    return load(spark, input_dir).where(F.col("descript").isNotNull())


# ---------------------------------------------------------------- categories

def incident_top_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 most frequent categories with their row counts."""
    return profile.top_categories(load(spark, input_dir), "category", 20)


def incident_category_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each category's count and its index by descending frequency."""
    return profile.frequency_index(load(spark, input_dir), "category", "label_index")


def incident_category_decode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Index fitted on reports before 2017, applied to all, decoded back.

    Unseen categories get the number of fitted categories, which decodes to
    ``__unknown``.
    """
    df = load(spark, input_dir)
    fit_rows = df.where(F.col("reported_at") < F.lit(FIT_BEFORE).cast("timestamp_ntz"))
    indexer = StringIndexer(inputCol="category", outputCol="label_index",
                            stringOrderType="frequencyDesc", handleInvalid="keep").fit(fit_rows)
    decoder = IndexToString(inputCol="label_index", outputCol="decoded",
                            labels=[*indexer.labels, "__unknown"])
    return decoder.transform(indexer.transform(df)).select(
        "incident_id", "category", "label_index", "decoded")


# ---------------------------------------------------------------- tokens

def incident_whitespace_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lower-cased descriptions split at every white-space character."""
    return tx.whitespace_tokens(described(spark, input_dir), "descript", "tokens").select(
        "incident_id", "descript", "tokens")


def word_tokens(df: DataFrame) -> DataFrame:
    """Adds ``tokens``: lower-cased, split at non-word characters, no empties."""
    return tx.regex_tokens(df, "descript", "tokens", pattern=r"\W")


def filtered_tokens(df: DataFrame) -> DataFrame:
    """Adds ``filtered``: word tokens without the stop words."""
    return tx.remove_stop_words(word_tokens(df), "tokens", "filtered", STOP_WORDS)


def incident_regex_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    out = word_tokens(described(spark, input_dir))
    return out.select("incident_id", "descript", "tokens",
                      F.size("tokens").cast("int").alias("n_tokens"))


def incident_stopword_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    return filtered_tokens(described(spark, input_dir)).select("incident_id", "descript", "filtered")


def incident_trigrams(spark: SparkSession, input_dir: str) -> DataFrame:
    out = tx.ngrams(word_tokens(described(spark, input_dir)), "tokens", "trigrams", 3)
    return out.select("incident_id", "descript", "trigrams")


# ---------------------------------------------------------------- term weights

def hashed_tf(spark: SparkSession, input_dir: str) -> DataFrame:
    return tx.hashed_counts(filtered_tokens(described(spark, input_dir)), "filtered", "tf",
                            HASH_BUCKETS)


def incident_hashed_tf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filtered tokens counted into 20 MurmurHash3 buckets."""
    return hashed_tf(spark, input_dir).select("incident_id", "descript", tx.as_array("tf").alias("tf"))


def incident_tf_idf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hashed counts weighted by ln((N + 1) / (df + 1))."""
    out = tx.idf_weight(hashed_tf(spark, input_dir), "tf", "tfidf")
    return out.select("incident_id", "descript", tx.as_array("tfidf").alias("tfidf"))


def group_keywords(tokens: DataFrame, group: str, term: str, n: int) -> DataFrame:
    """The ``n`` terms that set each value of ``group`` apart, from one row per
    token: ``group, rank, term, n_occurrences, n_categories, score``.

    All tokens of a group count as one document, and terms are weighted as in
    TF-IDF. Terms that every group has score 0 and are left out. Terms are counted
    before they are ranked, and tasks pass on only their ``n`` best of a group.
    """
    counts = tokens.groupBy(group, term).agg(F.count(F.lit(1)).alias("n_occurrences"))
    spread = counts.groupBy(term).agg(F.count(F.lit(1)).alias("n_categories"))
    n_groups = tokens.agg(F.count_distinct(F.col(group))).first()[0]
    score = F.round(F.col("n_occurrences") * F.log((F.lit(n_groups) + 1.0) / (F.col("n_categories") + 1)), 6)
    best = Window.partitionBy(group).orderBy(F.desc("score"), term)
    return (counts.join(spread, term).withColumn("score", score).where("score > 0")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select(group, "rank", term, "n_occurrences", "n_categories", "score"))


def incident_category_keywords(spark: SparkSession, input_dir: str, n: int = 10) -> DataFrame:
    """The ten words that best set each category apart."""
    tokens = filtered_tokens(described(spark, input_dir)).select("category", F.explode("filtered").alias("term"))
    return group_keywords(tokens, "category", "term", n)


def incident_unicode_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lower-cased words of letters and marks of any script, digits and underscores."""
    pieces = F.split(F.lower("descript"), r"[^\p{L}\p{M}\p{Nd}_]+")
    return described(spark, input_dir).select("incident_id", "descript", F.array_remove(pieces, "").alias("tokens"))


def vocabulary(filtered: DataFrame) -> DataFrame:
    return tx.build_vocabulary(filtered, "filtered", VOCAB_SIZE, MIN_DF)


def incident_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Terms in at least 5 descriptions, the 10,000 most frequent, numbered."""
    return vocabulary(filtered_tokens(described(spark, input_dir)))


def collect_terms(vocab: DataFrame) -> list[str]:
    """The vocabulary's terms in index order (bounded by the vocabulary size)."""
    return [r["term"] for r in vocab.orderBy("term_index").select("term").collect()]


def incident_term_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sparse counts of each description's filtered tokens over the vocabulary."""
    filtered = filtered_tokens(described(spark, input_dir))
    terms = collect_terms(vocabulary(filtered))
    counted = tx.with_sparse_term_counts(filtered, "filtered", terms)
    return counted.select("incident_id", "descript", F.lit(len(terms)).cast("int").alias("size"),
                          "indices", "values")


# ---------------------------------------------------------------- word vectors

def space_tokens(df: DataFrame) -> DataFrame:
    """Adds ``words``: the description split at white space, case kept, no empties."""
    return df.withColumn("words", F.filter(F.split(F.col("descript"), r"\s+"), lambda t: t != ""))


def run_word_vectors(spark: SparkSession, input_dir: str, seed: int = 1234) -> JobResult:
    rows = space_tokens(described(spark, input_dir))
    model = tx.word2vec(rows, "words", size=3, window=5, min_count=0, max_iter=1, seed=seed)
    vectors = model.getVectors().select("word", tx.as_array("vector").alias("vector"))
    means = model.transform(rows).select("incident_id", "descript",
                                         tx.as_array("mean_vector").alias("mean_vector"))
    return JobResult(vectors, {"model": model, "description_vectors": means})


def incident_word_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """3-dimensional skip-gram vectors, one row per distinct token."""
    return run_word_vectors(spark, input_dir).table


def incident_word_synonyms(spark: SparkSession, input_dir: str, n_words: int = 20,
                           k: int = 2) -> DataFrame:
    """The two nearest other words (cosine) for the 20 most frequent words."""
    result = run_word_vectors(spark, input_dir)
    model = result.reports["model"]
    rows = space_tokens(described(spark, input_dir))
    frequent = (rows.select(F.explode("words").alias("word")).groupBy("word").count()
                .orderBy(F.col("count").desc(), F.col("word").asc()).limit(n_words).collect())
    out = []
    for r in frequent:
        for rank, (synonym, similarity) in enumerate(model.findSynonymsArray(r["word"], k), 1):
            out.append((r["word"], int(r["count"]), rank, synonym, float(similarity)))
    return spark.createDataFrame(
        out, "word string, word_count bigint, rank int, synonym string, similarity double")


# ---------------------------------------------------------------- classification

def run_text_classification(spark: SparkSession, input_dir: str, seed: int = 100) -> JobResult:
    """Bag-of-words softmax model of category; every fitted state sees only
    the 70% training part."""
    rows = filtered_tokens(described(spark, input_dir))
    parts = sampling.assign_random_part(rows, [0.7, 0.3], seed)
    train = parts.where(F.col("part") == "train").select("category", "filtered").persist()
    test = parts.where(F.col("part") == "test").drop("part")
    terms = collect_terms(vocabulary(train))
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol="filtered", outputCol="features")
    labels = StringIndexer(inputCol="category", outputCol="label",
                           stringOrderType="frequencyDesc").fit(train)
    lr = LogisticRegression(maxIter=20, regParam=0.3, elasticNetParam=0.0, family="multinomial")
    decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels)
    model = Pipeline(stages=[counter, lr, decode]).fit(labels.transform(train.where(F.col("category").isNotNull())))
    train.unpersist()
    scored = model.transform(test).select("incident_id", "descript", "category", "predicted",
                                          models.probability_of(0).alias("probability_0"))
    table = profile.contingency_table(scored, "category", "predicted")
    top = (scored.orderBy(F.col("probability_0").desc(), F.col("incident_id"), F.col("descript"))
           .limit(10))
    counts = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    return JobResult(table, {"part_counts": counts, "top_label_0": top,
                             "vocabulary_size": len(terms), "labels": labels.labels})


def incident_text_classification(spark: SparkSession, input_dir: str) -> DataFrame:
    """Held-out actual-by-predicted category counts of the bag-of-words model."""
    return run_text_classification(spark, input_dir).table


# ---------------------------------------------------------------- topics

def run_topics(spark: SparkSession, input_dir: str, topics: int = 10, seed: int = 1234, max_iter: int = 40, sample: float = 0.1) -> JobResult:
    """Topics of the descriptions by latent Dirichlet allocation.

    Each of ``max_iter`` steps learns from a ``sample`` of the descriptions. The
    reports hold every term's probability under each topic and the ten most
    probable terms. Descriptions without a term of the vocabulary have no mix.
    """
    filtered = filtered_tokens(described(spark, input_dir))
    terms = collect_terms(vocabulary(filtered))
    if not terms:
        nothing = spark.createDataFrame([], "topic int, term string, probability double")
        return JobResult(filtered.select("incident_id", "descript", F.lit(None).cast("array<double>").alias("topic_mix")),
                         {"term_probabilities": nothing, "top_terms": nothing})
    counted = CountVectorizerModel.from_vocabulary(terms, inputCol="filtered", outputCol="features").transform(filtered)
    has_terms = F.size(F.unwrap_udt("features")["indices"]) > 0
    # A small offset makes the first steps count, since there are few of them.
    lda = LDA(k=topics, seed=seed, maxIter=max_iter, subsamplingRate=sample, learningOffset=10.0, optimizer="online")
    training = counted.where(has_terms).select("features").persist()
    model = lda.fit(training)
    training.unpersist()
    mixes = model.transform(counted).select(
        "incident_id", "descript", F.when(has_terms, tx.as_array("topicDistribution")).alias("topic_mix"))
    names = F.array(*[F.lit(t) for t in terms])

    def described_by(n: int) -> DataFrame:
        return (model.describeTopics(n).select("topic", F.inline(F.arrays_zip("termIndices", "termWeights")))
                .select("topic", F.get(names, F.col("termIndices")).alias("term"), F.col("termWeights").alias("probability")))

    return JobResult(mixes, {"term_probabilities": described_by(len(terms)), "top_terms": described_by(10)})


def incident_topics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each description's share of ten topics."""
    return run_topics(spark, input_dir).table


# ---------------------------------------------------------------- delimited text

def run_csv_roundtrip(spark: SparkSession, input_dir: str, folder: str | None = None,
                      sep: str = ";", quote: str = '"') -> JobResult:
    df = load(spark, input_dir)
    folder = folder or f"{job_dir(spark, 'incidents', fresh=True)}/csv"
    write_delimited(df, folder, sep=sep, quote=quote)
    back = read_delimited(spark, folder, sep=sep, quote=quote)
    return JobResult(back, {"folder": folder})


def incident_csv_roundtrip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reports written as ';'-separated text with a header and read back."""
    return run_csv_roundtrip(spark, input_dir).table


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw table registered under its own name.

INCIDENT_ROWS = "SELECT * FROM incident_reports"

INCIDENT_TOP_CATEGORIES = """
SELECT category, count(*) AS n FROM incident_reports GROUP BY category
ORDER BY n DESC, category ASC NULLS FIRST LIMIT 20
"""

INCIDENT_CATEGORY_INDEX = """
SELECT category, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS label_index
FROM incident_reports WHERE category IS NOT NULL GROUP BY category
"""

INCIDENT_CATEGORY_DECODE = """
WITH fit AS (SELECT category, count(*) AS n FROM incident_reports
             WHERE reported_at < TIMESTAMP '2017-01-01' AND category IS NOT NULL GROUP BY category),
idx AS (SELECT category, CAST(row_number() OVER (ORDER BY n DESC, category) - 1 AS DOUBLE) AS label_index
        FROM fit),
k AS (SELECT CAST(count(*) AS DOUBLE) AS k FROM fit)
SELECT r.incident_id, r.category, coalesce(idx.label_index, k.k) AS label_index,
       coalesce(idx.category, '__unknown') AS decoded
FROM incident_reports r LEFT JOIN idx ON r.category = idx.category CROSS JOIN k
"""

INCIDENT_WHITESPACE_TOKENS = """
WITH t AS (SELECT incident_id, descript, regexp_split_to_array(lower(descript), '[ \\t\\n\\r\\f\\v]') AS a
           FROM incident_reports WHERE descript IS NOT NULL)
SELECT incident_id, descript,
       CASE WHEN descript = '' THEN [''] ELSE
         a[1:coalesce(list_max(list_filter(list_transform(range(1, len(a) + 1),
                                                          lambda i: CASE WHEN a[i] <> '' THEN i END),
                                           lambda x: x IS NOT NULL)), 0)] END AS tokens
FROM t
"""

_WORD_TOKENS = """
SELECT incident_id, descript,
       list_filter(regexp_split_to_array(lower(descript), '[^a-zA-Z0-9_]'), lambda x: x <> '') AS tokens
FROM incident_reports WHERE descript IS NOT NULL
"""

INCIDENT_REGEX_TOKENS = f"""
SELECT incident_id, descript, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM ({_WORD_TOKENS})
"""

_FILTERED = f"""
SELECT incident_id, descript,
       list_filter(tokens, lambda x: lower(x) NOT IN ({", ".join(repr(w) for w in STOP_WORDS)})) AS filtered
FROM ({_WORD_TOKENS})
"""

INCIDENT_STOPWORD_FILTER = _FILTERED

INCIDENT_CATEGORY_KEYWORDS = f"""
WITH t AS (SELECT r.category, unnest(f.filtered) AS term
           FROM incident_reports r JOIN (SELECT DISTINCT descript, filtered FROM ({_FILTERED})) f ON r.descript = f.descript),
c AS (SELECT category, term, count(*) AS n_occurrences FROM t GROUP BY ALL),
d AS (SELECT *, count(*) OVER (PARTITION BY term) AS n_categories, (SELECT count(DISTINCT category) FROM t) AS n FROM c),
s AS (SELECT *, round(n_occurrences * ln((n + 1) / (n_categories + 1)), 6) AS score FROM d)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY score DESC, term) AS INTEGER) AS rank,
       term, n_occurrences, n_categories, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""

INCIDENT_TRIGRAMS = f"""
SELECT incident_id, descript,
       list_transform(range(1, len(tokens) - 1),
                      lambda i: tokens[i] || ' ' || tokens[i + 1] || ' ' || tokens[i + 2]) AS trigrams
FROM ({_WORD_TOKENS})
"""

_VOCAB_CTES = f"""
f AS MATERIALIZED (SELECT row_number() OVER () AS rid, incident_id, descript, filtered FROM ({_FILTERED})),
u AS (SELECT rid, unnest(filtered) AS term FROM f),
s AS (SELECT term, count(DISTINCT rid) AS doc_freq, count(*) AS total_count FROM u GROUP BY term
      HAVING count(DISTINCT rid) >= {MIN_DF}),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY total_count DESC, term) - 1 AS INTEGER) AS term_index,
                 doc_freq, total_count FROM s QUALIFY term_index < {VOCAB_SIZE})
"""

INCIDENT_VOCABULARY = f"WITH {_VOCAB_CTES} SELECT term, term_index, doc_freq, total_count FROM vocab"

INCIDENT_TERM_COUNTS = f"""
WITH {_VOCAB_CTES},
c AS (SELECT u.rid, vocab.term_index, CAST(count(*) AS DOUBLE) AS v
      FROM u JOIN vocab ON u.term = vocab.term GROUP BY u.rid, vocab.term_index),
a AS (SELECT rid, list(term_index ORDER BY term_index) AS indices, list(v ORDER BY term_index) AS vals
      FROM c GROUP BY rid)
SELECT f.incident_id, f.descript, CAST((SELECT count(*) FROM vocab) AS INTEGER) AS size,
       coalesce(a.indices, CAST([] AS INTEGER[])) AS indices,
       coalesce(a.vals, CAST([] AS DOUBLE[])) AS "values"
FROM f LEFT JOIN a ON f.rid = a.rid
"""
