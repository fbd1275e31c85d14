"""Text features: tokenizers, stop words, n-grams, hashed and vocabulary counts.

Tokenizing and counting use MLlib's JVM transformers or SQL expressions, so
the work stays inside the executors' JVM. Vocabulary statistics are grouped
aggregations with map-side partial counts, so a word found in a third of all
rows is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import (CountVectorizerModel, HashingTF, IDF, NGram, RegexTokenizer, StopWordsRemover,
                                Tokenizer, Word2Vec)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def whitespace_tokens(df: DataFrame, text: str, output: str = "tokens") -> DataFrame:
    """Lower-case and split at every single white-space character.

    Runs of white space give empty tokens between them; trailing empty
    tokens are dropped and an empty text gives one empty token.
    """
    return Tokenizer(inputCol=text, outputCol=output).transform(df)


def regex_tokens(df: DataFrame, text: str, output: str = "tokens", pattern: str = r"\W",
                 gaps: bool = True, lowercase: bool = True) -> DataFrame:
    """Lower-case, split at each match of ``pattern`` and drop empty tokens.

    The default ``\\W`` is ASCII-only, so accented letters split words and
    Korean words vanish; pass ``(?U)\\W`` to keep Unicode letters.
    """
    return RegexTokenizer(inputCol=text, outputCol=output, pattern=pattern, gaps=gaps,
                          minTokenLength=1, toLowercase=lowercase).transform(df)


def remove_stop_words(df: DataFrame, tokens: str, output: str, words: Sequence[str],
                      case_sensitive: bool = False) -> DataFrame:
    """Remove the given words (replacing the default list), keeping order and repeats."""
    return StopWordsRemover(inputCol=tokens, outputCol=output, stopWords=list(words),
                            caseSensitive=case_sensitive).transform(df)


def ngrams(df: DataFrame, tokens: str, output: str, n: int = 3) -> DataFrame:
    """Consecutive ``n`` tokens joined by a space; fewer than ``n`` gives []."""
    return NGram(inputCol=tokens, outputCol=output, n=n).transform(df)


def hashed_counts(df: DataFrame, tokens: str, output: str, num_features: int = 20) -> DataFrame:
    """Term counts in MurmurHash3 (x86_32, seed 42) buckets; collisions add."""
    return HashingTF(inputCol=tokens, outputCol=output, numFeatures=num_features).transform(df)


def idf_weight(df: DataFrame, counts: str, output: str) -> DataFrame:
    """Multiply counts by ``ln((N + 1) / (df + 1))``, without normalising."""
    return IDF(inputCol=counts, outputCol=output).fit(df).transform(df)


def as_array(col: str) -> Column:
    return vector_to_array(F.col(col))


def with_run_lengths(df: DataFrame, values: Column, output: str) -> DataFrame:
    """Adds ``output``: the run-length encoding of ``values`` after sorting, as
    ``array<struct<value, count>>``.

    Linear in the array length after the sort: a run ends where the next
    element differs, and its length is the distance to the previous run end.
    Each intermediate array is its own projection; Catalyst keeps projections
    apart when merging them would re-evaluate a non-trivial expression, so the
    sort and the run ends are computed once per row, not once per element.
    """
    staged = df.withColumn("__sorted", F.array_sort(values))
    s = F.col("__sorted")
    n = F.size(s)
    staged = staged.withColumn("__ends", F.when(n <= 0, F.array().cast("array<int>")).otherwise(
        F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                 lambda p: (p == n) | (F.element_at(s, p) != F.try_element_at(s, p + 1)))))
    ends = F.col("__ends")
    return staged.withColumn(output, F.transform(ends, lambda p, j: F.struct(
        F.element_at(s, p).alias("value"),
        (p - F.when(j == 0, F.lit(0)).otherwise(F.element_at(ends, j))).alias("count")))
    ).drop("__sorted", "__ends")


def term_statistics(df: DataFrame, tokens: str) -> DataFrame:
    """Per term: ``doc_freq`` (rows containing it) and ``total_count``.

    Rows need no key: each row's tokens are sorted and run-length encoded in
    the row, giving one (term, count) pair per distinct term, and a single
    aggregation with map-side partial counts sums them.
    """
    runs = with_run_lengths(df.select(tokens), F.col(tokens), "__runs")
    # inline_outer: for plain inline the optimizer infers a non-empty filter and
    # pushes it below the staged projections, re-inlining the sort per element.
    pairs = runs.select(F.inline_outer("__runs")).where(F.col("count").isNotNull())
    return (pairs.groupBy(F.col("value").alias("term"))
            .agg(F.count(F.lit(1)).alias("doc_freq"),
                 F.sum("count").cast("bigint").alias("total_count")))


def build_vocabulary(df: DataFrame, tokens: str, vocab_size: int = 10000, min_df: int = 5) -> DataFrame:
    """Terms in at least ``min_df`` rows, the ``vocab_size`` most frequent.

    Ordered by total count descending, ties by term (code-point order), and
    numbered from 0 in that order. The ranking is a top-k over the per-term
    counts; the final numbering sees at most ``vocab_size`` rows.
    """
    stats = term_statistics(df, tokens).where(F.col("doc_freq") >= min_df)
    order = [F.col("total_count").desc(), F.col("term").asc()]
    top = stats.orderBy(*order).limit(vocab_size)
    return top.select("term", (F.row_number().over(Window.orderBy(*order)) - 1)
                      .cast("int").alias("term_index"), "doc_freq", "total_count")


def with_sparse_term_counts(df: DataFrame, tokens: str, terms: Sequence[str],
                            indices: str = "indices", values: str = "values") -> DataFrame:
    """Adds vocabulary counts of a token array as sparse ``indices``/``values``.

    ``terms`` is a collected vocabulary of bounded size, in index order. Indices
    come out ascending; tokens outside the vocabulary are ignored.
    """
    if not terms:
        return df.withColumns({indices: F.array().cast("array<int>"), values: F.array().cast("array<double>")})
    counted = CountVectorizerModel.from_vocabulary(list(terms), inputCol=tokens, outputCol="__counts").transform(df)
    vector = F.unwrap_udt("__counts")
    return counted.withColumns({indices: vector["indices"], values: vector["values"]}).drop("__counts")


def word2vec(df: DataFrame, tokens: str, size: int = 3, window: int = 5, min_count: int = 0,
             max_iter: int = 1, seed: int = 1234, output: str = "mean_vector", partitions: int = 1):
    """Skip-gram word vectors; ``transform`` gives each row the mean of its
    tokens' vectors.

    Rows are dealt and ordered by content, so with one part the same input and
    seed give the same vectors however the input is partitioned. More
    ``partitions`` are trained in as many tasks and averaged after every
    iteration; MLlib lets tasks of one executor update the same vectors, so
    these then differ a little from run to run.
    """
    place = F.xxhash64(F.col(tokens))
    dealt = df.select(tokens).repartition(partitions, place).sortWithinPartitions(place, F.col(tokens))
    return Word2Vec(inputCol=tokens, outputCol=output, vectorSize=size, windowSize=window, minCount=min_count,
                    maxIter=max_iter, seed=seed, numPartitions=partitions).fit(dealt)
