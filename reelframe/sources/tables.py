"""Readers for the catalogue, genre and rating tables.

Files are read **by column position**: headerless CSV exports name their columns ``_c0, _c1, ...``
and some Parquet conversions keep those names, so the reader assigns the declared names and types
by position and ignores any columns past the declared ones.  Only the declared columns are
projected, so Parquet scans read no other column chunks, and filters written later on the named
columns still reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe import schemas
from reelframe.functions.columns import epoch_time, is_int64_text
from reelframe.sources.records import csv_records

# Options for headerless RFC 4180 CSV: fields in double quotes, an inner quote doubled, one record
# per line, nothing trimmed, empty fields read as null.
CSV_READ_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _schema_of(table: str | T.StructType) -> T.StructType:
    return schemas.TABLES[table] if isinstance(table, str) else table


def parse_text(text: Column, data_type: T.DataType, strict: bool = False) -> Column:
    """Convert a text column to ``data_type``.

    Timestamps accept whole epoch seconds or ISO-8601 text; other types use Spark's cast.  Bad
    text gives null, or fails the job when ``strict``.
    """
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.TimestampType):
        trimmed = F.trim(text)
        epoch = epoch_time(trimmed.try_cast("bigint"))
        parsed = F.when(is_int64_text(trimmed), epoch).otherwise(F.try_to_timestamp(trimmed))
        if strict:
            return F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(
                F.raise_error(F.concat(F.lit("bad timestamp: "), text)).cast("timestamp"))
        return parsed
    return text.cast(data_type) if strict else text.try_cast(data_type)


def project_positional(df: DataFrame, table: str | T.StructType, strict: bool = False,
                       keep: list[str] | None = None) -> DataFrame:
    """Name and type the first columns of ``df`` by position; drop the rest except ``keep``.

    A column that already has the declared type is passed through unchanged; a text column is
    parsed with :func:`parse_text`; any other type is cast (``try_cast`` unless ``strict``).
    """
    schema = _schema_of(table)
    positional = [c for c in df.columns if c not in (keep or [])]
    if len(positional) < len(schema.fields):
        raise ValueError(
            f"expected at least {len(schema.fields)} columns, found {len(df.columns)}: {df.columns}")
    types = {f.name: f.dataType for f in df.schema.fields}
    by_position = [(c, types[c]) for c in positional]
    out = []
    for field, (name, have) in zip(schema.fields, by_position):
        src = F.col(f"`{name}`")
        if have == field.dataType:
            expr = src
        elif isinstance(have, T.StringType):
            expr = parse_text(src, field.dataType, strict)
        else:
            expr = src.cast(field.dataType) if strict else src.try_cast(field.dataType)
        out.append(expr.alias(field.name))
    return df.select(*out, *[F.col(f"`{k}`") for k in (keep or [])])


def read_csv(spark: SparkSession, path: str | list[str], table: str | T.StructType | None = None,
             strict: bool = False, multi_line: bool = False) -> DataFrame:
    """Scan headerless CSV.

    With a table name or schema, every field is read as text and converted by position (extra
    trailing fields are ignored); without one, types are inferred, which costs an extra pass over
    the data and is meant for arbitrary files only.  ``multi_line`` allows line breaks in quoted fields.
    Files of a known table are then still read by many tasks each (see :mod:`reelframe.sources.records`);
    files without one are read by one task each.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if table is None:
        return reader.option("inferSchema", "true").option("multiLine", str(multi_line).lower()).csv(path)
    schema = _schema_of(table)
    names = [f"_c{i}" for i in range(len(schema.fields))]
    if not multi_line:
        as_text = T.StructType([T.StructField(n, T.StringType()) for n in names])
        return project_positional(reader.schema(as_text).csv(path), schema, strict)
    quoted, plain = (line_fields(F.col("record"), q, len(names)) for q in (True, False))
    fields = csv_records(spark, path).select(F.when(F.contains("record", F.lit('"')), quoted).otherwise(plain).alias("fields"))
    columns = fields.select(*[F.nullif(F.get("fields", F.lit(i)), F.lit("")).alias(n) for i, n in enumerate(names)])
    return project_positional(columns, schema, strict)


def read_parquet(spark: SparkSession, path: str | list[str], table: str | T.StructType | None = None,
                 strict: bool = False) -> DataFrame:
    """Scan Parquet, assigning the declared names and types by position when a table is given."""
    df = spark.read.parquet(path) if isinstance(path, str) else spark.read.parquet(*path)
    return df if table is None else project_positional(df, table, strict)


def detect_format(path: str) -> str:
    """``csv`` for paths ending in .csv/.txt (optionally compressed), else ``parquet``."""
    p = path.rstrip("/").lower()
    for ext in (".gz", ".bz2", ".zst", ".snappy"):
        if p.endswith(ext):
            p = p[: -len(ext)]
    return "csv" if p.endswith((".csv", ".txt")) else "parquet"


def read_table(spark: SparkSession, path: str, table: str | T.StructType, fmt: str | None = None,
               strict: bool = False) -> DataFrame:
    """Read one of the tables from CSV or Parquet by column position."""
    fmt = fmt or detect_format(path)
    if fmt == "csv":
        return read_csv(spark, path, table, strict)
    if fmt == "parquet":
        return read_parquet(spark, path, table, strict)
    raise ValueError(f"unsupported format: {fmt}")


def load_tables(spark: SparkSession, folder: str, names=("movies", "genres", "ratings"),
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read ``<folder>/<name>.<fmt>`` for each name, typed by position."""
    return {n: read_table(spark, f"{folder.rstrip('/')}/{n}.{fmt}", n, fmt) for n in names}


#: What a quoted field holds between its quotes: text, and doubled quotes.  Possessive, so that long fields
#: need no backtracking.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
#: A line whose last field opens a quote that nothing ends.
_UNCLOSED = f'(?s)^(?:(?:"{_INSIDE}"[^,]*+|[^",][^,]*+)?+,)*+"{_INSIDE}\\z'


def read_lines(spark: SparkSession, path: str | list[str], table: str | T.StructType,
               quoted: bool = True, strict: bool = False) -> DataFrame:
    """Turn raw text lines into a typed table.

    Lines are split by :func:`line_fields`; missing and empty fields are null, and empty lines are
    skipped.
    """
    schema = _schema_of(table)
    lines = spark.read.text(path).where(F.length("value") > 0)
    n = len(schema.fields)
    fields = lines.select(line_fields(F.col("value"), quoted, n).alias("fields"))
    field = [F.try_element_at("fields", F.lit(i + 1)) for i in range(n)]
    fields = fields.select(*[F.when(f != "", f).alias(f"_c{i}") for i, f in enumerate(field)])
    return project_positional(fields, schema, strict)


def line_fields(line: Column, quoted: bool, most: int | None = None) -> Column:
    """The fields of a raw line, in order, as text, ``most`` of them at most; empty fields are empty strings.

    With ``quoted``, a double quote opens a quoted field as its first character only.  Inside, commas
    are text and doubled quotes stand for one; text after the closing quote is appended, and a field
    that is not closed runs to the end of the line.  Otherwise every comma splits.
    """
    if not quoted:
        fields = F.split(line, ",", -1)
        return F.slice(fields, 1, most) if most else fields
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f'(?s),("{_INSIDE}(?:"[^,]*+)?|[^,]*+)'), F.lit(1))
    if most:
        fields = F.slice(fields, 1, most)

    def text(field: Column) -> Column:
        body = F.replace(F.regexp_extract(field, f'^"({_INSIDE})', 1), F.lit('""'), F.lit('"'))
        rest = F.regexp_extract(field, f'(?s)^"{_INSIDE}"(.*)', 1)
        return F.when(field.startswith('"'), F.concat(body, rest)).otherwise(field)

    return F.transform(fields, text)


def has_unclosed_quote(line: Column) -> Column:
    """Whether the last field of a line, split with quotes, is never closed."""
    return F.rlike(line, F.lit(_UNCLOSED))


def read_line_fields(spark: SparkSession, path: str, quoted_feeds: tuple[str, ...] = ("movies",)) -> DataFrame:
    """``feed`` and ``fields`` (see :func:`line_fields`) of every line of text files, empty ones too.

    The files lie in one folder for each feed (``feed=<name>``).
    """
    lines = spark.read.schema("value string, feed string").text(path)
    quoted = F.coalesce(F.col("feed").isin(*quoted_feeds), F.lit(False))
    return lines.select("feed", F.when(quoted, line_fields(F.col("value"), True))
                        .otherwise(line_fields(F.col("value"), False)).alias("fields"))
