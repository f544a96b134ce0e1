"""Declared schemas of the tables, in column-position order.

Files are read by position: the i-th column of a file is the i-th field below, whatever it is
called on disk, and columns past the declared ones are ignored.
"""

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("runtime", T.StringType()),
    T.StructField("cost", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
])

GENRES = T.StructType([
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("genre", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

LANDING_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("feed", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
])

RATING_ARRIVALS = T.StructType([
    T.StructField("arrival_seq", T.LongType(), False),
    *RATINGS.fields,
])

FILES = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("text", T.StringType()),
])

LICENSE_WORDINGS = T.StructType([
    T.StructField("wording_id", T.LongType(), False),
    T.StructField("license", T.StringType(), False),
    T.StructField("wording", T.StringType(), False),
])

TABLES = {
    "movies": MOVIES,
    "genres": GENRES,
    "ratings": RATINGS,
    "landing_lines": LANDING_LINES,
    "rating_arrivals": RATING_ARRIVALS,
    "files": FILES,
    "license_wordings": LICENSE_WORDINGS,
}

MOVIE_COLUMNS = [f.name for f in MOVIES.fields]
