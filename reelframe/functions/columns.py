"""Native column expressions.

Everything here is a plain Catalyst expression, so it stays inside whole-stage code generation
and never leaves the JVM.  ANSI mode is on by default in Spark 4, so every conversion that can
meet bad data uses a ``try_`` function and yields null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# A calendar date spelled YYYY-MM-DD.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# An optionally signed run of decimal digits.
_DECIMAL_INT = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(release_date: Column | str = "release_date") -> Column:
    """Year of the date spelled by the first ten characters of a raw date text.

    ``2000-01-01T00:30:00.000+02:00`` is 2000: the offset is ignored, so the year never depends on
    the session time zone.  A bare year, ``2003/04/05``, ``n/a`` or an impossible day such as
    ``2003-02-30`` give null.
    """
    head = F.substring(_col(release_date), 1, 10)
    return F.when(head.rlike(_ISO_DATE), F.year(F.try_to_date(head, "yyyy-MM-dd"))).cast("int")


def profit_pct(cost: Column | str = "cost", revenue: Column | str = "revenue") -> Column:
    """Percentage return on cost, ``(revenue - cost) / cost * 100``.

    The difference is taken on the 64-bit integers, then divided in double precision.  A zero
    cost gives null rather than an error.
    """
    cost, revenue = _col(cost), _col(revenue)
    return F.try_divide((revenue - cost).cast("double"), cost.cast("double")) * F.lit(100.0)


def year_bucket(year: Column | str, start: int = 2000, width: int = 5, buckets: int = 4) -> Column:
    """Number of the fixed-width period holding ``year``: 1 for [start, start + width), ...

    The last bucket is open-ended; years before ``start`` and null years give null.
    """
    year = _col(year)
    n = F.floor((year - F.lit(start)) / F.lit(width)).cast("int") + F.lit(1)
    return (F.when(year.isNull() | (year < start), F.lit(None).cast("int"))
            .when(n > buckets, F.lit(buckets))
            .otherwise(n))


def exact_mean(value: Column | str) -> Column:
    """Mean of a double column that does not depend on how rows are split across tasks.

    Doubles summed in a different order can differ in the last bits; the values are summed as
    ``DECIMAL(38,18)`` instead (exact and order-free for totals up to 10^20), and the exact sum is
    converted to double once and divided by the count.  Groups with larger values or totals have
    the plain mean.
    """
    v = _col(value)
    exact = v.try_cast("decimal(38,18)")
    total = F.when(F.count(exact) == F.count(v), F.try_sum(exact)).cast("double")
    return F.coalesce(F.try_divide(total, F.count(v).cast("double")), F.avg(v))


def epoch_time(seconds: Column | str) -> Column:
    """Instant of a whole number of epoch seconds; null if no timestamp can hold it."""
    seconds = _col(seconds)
    limit = (2**63 - 1) // 1_000_000
    return F.timestamp_seconds(F.when(seconds.between(-limit, limit), seconds))


def text_length(text: Column | str) -> Column:
    """Length in Unicode code points, nothing trimmed, with 0 for a null text."""
    return F.coalesce(F.length(_col(text)), F.lit(0))


def is_int64_text(text: Column | str) -> Column:
    """True when ``text`` is a base-10 integer that fits in 64 bits (no surrounding spaces)."""
    text = _col(text)
    return F.coalesce(text.rlike(_DECIMAL_INT) & text.try_cast("bigint").isNotNull(), F.lit(False))


def to_numeric(text: Column | str, data_type: str | DataType, strict: bool = False) -> Column:
    """Text to a number: null on bad input, or a failing job when ``strict``."""
    text = _col(text)
    return text.cast(data_type) if strict else text.try_cast(data_type)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_day(ts), "month")


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``release_year``, ``profit_pct`` and ``year_bucket`` callable from SQL text.

    They are SQL functions, not Python UDFs, so queries that call them keep whole-stage code
    generation and constant folding.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION release_year(release_date STRING) RETURNS INT "
        "RETURN CAST(CASE WHEN substr(release_date, 1, 10) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' "
        "THEN year(try_to_date(substr(release_date, 1, 10), 'yyyy-MM-dd')) END AS INT)")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION profit_pct(cost BIGINT, revenue BIGINT) "
        "RETURNS DOUBLE RETURN try_divide(CAST(revenue - cost AS DOUBLE), CAST(cost AS DOUBLE)) * 100.0")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION year_bucket(y INT, start INT, width INT, buckets INT) "
        "RETURNS INT RETURN CASE WHEN y IS NULL OR y < start THEN CAST(NULL AS INT) "
        "ELSE least(CAST(floor((y - start) / width) AS INT) + 1, buckets) END")
