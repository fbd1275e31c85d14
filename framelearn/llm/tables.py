"""Small helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelearn.session import job_dir

# White space between words, as a Java and Python character class.
SPACE = r"[ \x09-\x0D]+"

# Rows up to which a lookup table of a few numbers per row is broadcast; larger
# ones are joined by shuffling.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then start from files that outlive any executor instead of
    computing ``df`` again.
    """
    path = job_dir(df.sparkSession, "corpus", name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcasting when it has few rows. ``df`` is counted,
    so it should be a stored table or a cheap one."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """Words of ``text``: the runs between white space, in order."""
    return F.array_remove(F.split(text, SPACE, -1), "")
