"""Sources and sinks: table readers, feed-line parsers and atomic writers."""
from reelframe.sources.sinks import (
    path_exists,
    write_atomic,
    write_headerless_csv,
    write_result,
)
from reelframe.sources.tables import (
    detect_format,
    load_tables,
    project_positional,
    read_csv,
    read_lines,
    read_parquet,
    read_table,
)

__all__ = [
    
    "path_exists", "write_atomic", "write_headerless_csv", "write_result",
    "detect_format", "load_tables", "project_positional", "read_csv", "read_lines",
    "read_parquet", "read_table",
]
