"""reelframe: Spark-native analytics over a movie catalogue, its genre tags and user ratings.

The library is organised the way a Spark job is:

* ``reelframe.sources``   -- readers for the three tables (CSV or Parquet, by column position),
                             the raw landing-feed parsers and the result sinks;
* ``reelframe.functions`` -- column expressions (release year, percentage return, periods, ...);
* ``reelframe.operators`` -- reusable DataFrame operators (filters, joins, aggregates, per-group
                             selection, sketches);
* ``reelframe.plans``     -- the analyses themselves, each a lazy function from DataFrames to a
                             DataFrame;
* ``reelframe.streaming`` -- Structured Streaming versions of the analyses and feed ingestion.
"""

__version__ = "0.1.0"
