"""Running SQL text over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.functions.columns import register_sql_functions


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Name each DataFrame as a temporary view and run ``query`` (CTEs allowed) over them.

    ``release_year``, ``profit_pct`` and ``year_bucket`` are registered first, so the SQL form of
    an analysis can use the same rules as the DataFrame form.  The views are lazy: the query is
    planned and optimized as a whole, exactly like the DataFrame version.
    """
    register_sql_functions(spark)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


# The most profitable movie(s) of each year from 2000 on, in Spark SQL with the shared functions.
TOP_PROFIT_BY_YEAR_SPARK_SQL = """
WITH p AS (
  SELECT DISTINCT movie_id, title, release_year(release_date) AS year, profit_pct(cost, revenue) AS profit_pct
  FROM movies
  WHERE cost > 0 AND revenue > 0 AND release_date >= '2000')
SELECT year, title, profit_pct FROM (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY profit_pct DESC) AS rk FROM p WHERE year >= 2000)
WHERE rk = 1
ORDER BY year
"""

# Periods of Drama summaries, in Spark SQL with the shared functions.
SUMMARY_LENGTH_BY_PERIOD_SPARK_SQL = """
SELECT year_bucket(release_year(m.release_date), 2000, 5, 4) AS period,
       avg(coalesce(length(m.summary), 0)) AS avg_summary_chars
FROM movies m JOIN genres g ON g.movie_id = m.movie_id
WHERE g.genre = 'Drama' AND release_year(m.release_date) >= 2000
GROUP BY 1
"""
