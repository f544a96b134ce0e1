"""Texts of an Arrow batch as numbers: blocks of bounded size, and tokens as places in a table of distinct ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of text in a block, unless a single text has more.
BLOCK_CHARS = 4_000_000


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = BLOCK_CHARS) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that the texts of each part have at most ``most`` characters together."""
    for batch in batches:
        lengths = pc.fill_null(pc.utf8_length(batch[text]), 0).to_numpy().astype(np.int64)
        at = 0
        while at < batch.num_rows:
            many = max(1, int(np.searchsorted(lengths[at:].cumsum(), most, "right")))
            yield batch.slice(at, many)
            at += many


def coded(lists: list[list], data_type: pa.DataType) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct tokens of all lists; the place of every token there, list after list; and where each
    list starts and ends among them."""
    tokens = pa.array([t for tokens in lists for t in tokens], data_type).dictionary_encode()
    return tokens.dictionary, tokens.indices.to_numpy(), np.cumsum([0, *map(len, lists)], dtype=np.int64)
