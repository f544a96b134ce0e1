"""Records of CSV files whose quoted fields hold line breaks, read by many tasks for each file.

Spark splits a large text file into blocks, each read by its own task, and a task cannot tell from its block
alone whether it begins inside a quoted field.  So the files are read twice.  First each block says whether it
ends inside a field, for both ways in which it may begin; following these answers from the top of
the file gives every block its true beginning.  Then the lines are put together to records.

Where no field holds a line break, the lines are the records.  Where no record lies across blocks, each task has
its records whole.  Else the files are read once more for the pieces of those records, which are sent to other tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A line whose last field opens a quote that nothing ends.
UNCLOSED = re.compile(r'(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+)?+,)*+"[^"]*+(?:""[^"]*+)*+\Z')


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after a line, if one was (``inside``) or was not open before it."""
    if '"' not in line:
        return inside
    return UNCLOSED.match('"' + line if inside else line) is not None


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Lines with the file and start of their block.  The lines of one block may come in several turns."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            block = batch["file"][at].as_py(), batch["start"][at].as_py()
            same = pc.and_(pc.equal(batch["file"], block[0]), pc.equal(batch["start"], block[1]))
            many = pc.sum(same.slice(at)).as_py()
            yield block, batch["value"].slice(at, many)
            at += many


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the lines with quotes of each block: whether it ends inside a field if it begins outside (``out``) or
    inside (``within``), and whether any line leaves a field open if it begins outside (``breaks``)."""
    ends: dict[tuple[str, int], tuple[bool, bool, bool]] = {}
    for block, lines in _by_block(batches):
        out, within, breaks = ends.get(block, (False, True, False))
        for line in lines.to_pylist():
            # Most lines with quotes settle the matter: both beginnings have the same end from there on.
            same = out == within
            out = ends_inside(line, out)
            within = out if same else ends_inside(line, within)
            breaks = breaks or out
        ends[block] = out, within, breaks
    yield pa.RecordBatch.from_pylist(
        [{"file": f, "start": s, "out": a, "within": b, "breaks": c} for (f, s), (a, b, c) in ends.items()],
        pa.schema([("file", pa.string()), ("start", pa.int64()), *[(n, pa.bool_()) for n in ("out", "within", "breaks")]]))


def _open_ends(ends: DataFrame) -> DataFrame:
    """``file`` and ``open`` of the files with line breaks in fields: the blocks that end inside a field, each with
    the next block that has quotes, if there is one.  The field goes on to there."""
    in_file = Window.partitionBy("file").orderBy("start")
    so_far = in_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A block decides how it ends, leaves things as they were, or turns them round.
    turns = F.when(F.col("out") & ~F.col("within"), 1).otherwise(0)
    decides = F.when(F.col("out") == F.col("within"), F.struct(F.col("out").cast("int").alias("end"), "turned"))
    is_open = (F.coalesce("last.end", F.lit(0)) + F.col("turned") - F.coalesce("last.turned", F.lit(0))) % 2 == 1
    return (ends.withColumn("turned", F.sum(turns).over(so_far))
            .withColumn("last", F.last(decides, ignorenulls=True).over(so_far))
            .withColumn("until", F.lead("start").over(in_file))
            .groupBy("file").agg(F.max("breaks").alias("breaks"),
                                 F.collect_list(F.when(is_open, F.struct("start", "until"))).alias("open"))
            .where("breaks").select("file", "open"))


def _records(open_ends: dict[str, list[tuple[int, int | None]]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Whole records, and the pieces of those that begin or end in another block: ``opens`` is true for the
    first piece, false for others, and null for whole records.  ``open_ends``: by file, see :func:`_open_ends`."""
    schema = pa.schema([("record", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("opens", pa.bool_())])

    def rows(records: pa.Array | list[str], block: tuple[str, int], opens: bool | None = None) -> pa.RecordBatch:
        n = len(records)
        return pa.RecordBatch.from_arrays([pa.array(records, pa.string()), pa.array([block[0]] * n, pa.string()),
                                           pa.array([block[1]] * n, pa.int64()), pa.array([opens] * n, pa.bool_())],
                                          schema=schema)

    def is_inside(block: tuple[str, int]) -> bool:
        return any(start < block[1] and (until is None or block[1] <= until) for start, until in open_ends.get(block[0], []))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, begun, opens = None, [], True
        for block, lines in _by_block(batches):
            if block != current:
                if begun:
                    yield rows(["\n".join(begun)], current, opens)
                # The rest of a record of an earlier block comes first, if there is one.
                current, begun, opens = block, [], not is_inside(block)
            if opens and not begun and not pc.any(pc.match_substring(lines, '"')).as_py():
                yield rows(lines, block)
                continue
            whole = []
            for line in lines.to_pylist():
                is_open = ends_inside(line, bool(begun) or not opens)
                begun.append(line)
                if not is_open:
                    record, begun = "\n".join(begun), []
                    if opens:
                        whole.append(record)
                    else:
                        yield rows([record], block, False)
                        opens = True
            yield rows(whole, block)
        if begun:
            yield rows(["\n".join(begun)], current, opens)

    return read


def csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``record``: every record of headerless CSV files as text, with the line breaks in its quoted fields.

    Records end with a line feed, or a carriage return and a line feed.  Empty lines between records are
    left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    ends = lines.where(F.contains("value", F.lit('"'))).mapInArrow(
        _block_ends, "file string, start long, out boolean, within boolean, breaks boolean")
    # A row for each file with line breaks in fields, and in it the few blocks that end inside one.
    open_ends = {r.file: [tuple(block) for block in r.open] for r in _open_ends(ends).collect()}
    if open_ends:
        found = lines.mapInArrow(_records(open_ends), "record string, file string, start long, opens boolean")
        records = found.where("opens is null").select("record")
    else:
        records = lines.select(F.col("value").alias("record"))
    if any(open_ends.values()):
        in_file = Window.partitionBy("file").orderBy("start", "opens")
        pieces = found.where("opens is not null").withColumn("number", F.count_if("opens").over(in_file))
        joined = pieces.groupBy("file", "number").agg(
            F.array_sort(F.collect_list(F.struct("start", "opens", "record"))).alias("pieces"))
        records = records.union(joined.select(F.array_join(F.col("pieces.record"), "\n")))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")
