"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.session import work_folder

#: White space between words: the ASCII space and the controls from tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of a table, whatever signs their names hold."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]


def packed(df: DataFrame, **more: Column) -> DataFrame:
    """The input columns as one struct ``row``, so that working columns cannot clash with them."""
    return df.select(F.struct(*columns_of(df)).alias("row"), *[c.alias(n) for n, c in more.items()])


def unpacked(df: DataFrame, **results: Column | str) -> DataFrame:
    """The columns of ``row`` again, followed by the results, which replace columns they clash with."""
    taken = {n.lower() for n in results}
    kept = [F.col("row").getField(n).alias(n) for n in df.schema["row"].dataType.names
            if n.lower() not in taken]
    return df.select(*kept, *[(F.col(c) if isinstance(c, str) else c).alias(n)
                              for n, c in results.items()])


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a re-used result as Parquet into the shared checkpoint folder and read it again.

    Later stages then neither repeat the work behind it nor depend on the executors that did it,
    and Spark knows its size when it picks a join.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text, in order: runs of anything but white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
