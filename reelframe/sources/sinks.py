"""Result sinks.

Writes go through a staging folder that is renamed into place only after Spark's commit
succeeded, so a stopped run never leaves a target folder that a rerun would take as complete,
and an existing target is an error unless the caller asks otherwise.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def publish(spark: SparkSession, staging_path: str, path: str) -> str:
    """Give a finished folder its final name, with all tables in it at once.

    A target that exists by then is left as it is: the job fails, and the folder, which it made itself, goes.
    """
    fs, target = _fs(spark, path)
    _, staging = _fs(spark, staging_path)
    # Unlike FileSystem.rename, this refuses a target that another job published meanwhile, where the
    # other would move the new folder into it.
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.NONE
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target.getParent())
    try:
        files.rename(fs.makeQualified(staging), fs.makeQualified(target), options)
    except Py4JJavaError as error:
        fs.delete(staging, True)
        raise FileExistsError(f"could not publish {path}: {error.java_exception.getMessage()}") from error
    return path


def staging_folder(path: str) -> str:
    """A new folder name beside ``path`` for work that is not finished."""
    return f"{path.rstrip('/')}.__staging-{uuid.uuid4().hex}"


def write_atomic(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                 options: dict | None = None, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path`` and publish it with one rename.

    ``mode`` says what an existing target means: ``errorifexists`` (the default) fails before any
    work, ``ignore`` leaves it and writes nothing.  Nothing is ever replaced.  A target that appears
    during the write is left as it is, and the job fails.
    """
    if mode not in ("errorifexists", "ignore"):
        raise ValueError(f"unknown mode {mode}")
    spark = df.sparkSession
    fs, target = _fs(spark, path)
    if fs.exists(target):
        if mode == "ignore":
            return path
        raise FileExistsError(f"[PATH_ALREADY_EXISTS] {path} already exists")
    staging_path = staging_folder(path)
    writer = df.write.format(fmt).mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging_path)
    return publish(spark, staging_path, path)


def write_result(df: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists") -> str:
    """Save a result table; CSV results get a header line and keep spaces as they are."""
    options = {}
    if fmt == "csv":
        options = {"header": "true", "quote": '"', "escape": '"',
                   "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return write_atomic(df, path, fmt=fmt, mode=mode, options=options)


def write_headerless_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Export a table as headerless RFC 4180 CSV with nulls as empty fields.

    Timestamps are written as ISO-8601 UTC with microseconds, so a round trip loses nothing.
    """
    options = {"header": "false", "quote": '"', "escape": '"', "quoteAll": "false",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "nullValue": "", "emptyValue": '""',
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    return write_atomic(df, path, fmt="csv", mode=mode, options=options)
