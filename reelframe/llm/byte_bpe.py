"""Byte-level BPE: texts to token ids by a local rank file, and ids back to raw bytes."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.common import packed, unpacked

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: No piece of SPLIT_PATTERN reaches over this place: white space only ever opens a piece.
SAFE_BOUNDARY = regex.compile(r"(?<=[A-Za-z0-9.,])(?=[ \n])")
#: A run of white space that is too long for the library's splitter.
SPACE_RUN = regex.compile(r"\p{White_Space}{10000,}+")
#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 200_000


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at the first safe boundary after every ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := SAFE_BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def text_ids(text: str, encoding: tiktoken.Encoding) -> Iterator[np.ndarray]:
    """Ids of a text, part by part.

    A long run of white space is encoded by itself, since the library's splitter fails on it.  As there, it is
    one piece, without its last character if something follows, which may belong to the next piece.
    """
    def plain(start: int, end: int) -> Iterator[np.ndarray]:
        for part in text_parts(text[start:end]):
            yield np.array(encoding.encode_ordinary(part), dtype=np.int32)

    at = 0
    for run in SPACE_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        yield from plain(at, run.start())
        yield np.array(encoding._encode_single_piece(text[run.start():end]), dtype=np.int32)
        at = end
    yield from plain(at, len(text))


def encode_texts(df: DataFrame, rank_file: str, text: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids``, the token ids of the whole text, without special tokens.

    ``rank_file`` is read once, by the process that plans the job, and sent with the tasks.  Null
    and empty texts have no ids.
    """
    with open(rank_file, "rb") as f:
        ranks = f.read()

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks, pattern)
        # Flat 32-bit arrays: lists of Python numbers take ten times the memory.
        parts, ends = [np.empty(0, dtype=np.int32)], [0]
        for text in texts:
            own = list(text_ids(text.as_py() or "", encoding))
            parts += own
            ends.append(ends[-1] + sum(map(len, own)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)))

    return unpacked(packed(df, ids=ids(F.col(text))), ids="ids")


def decode_ids(df: DataFrame, rank_file: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for (none for a null list).

    These are the raw bytes, so ids that end within a character decode too.
    """
    with open(rank_file, "rb") as f:
        ranks = f.read()

    @F.arrow_udf("binary")
    def raw(lists: pa.Array) -> pa.Array:
        decode = _encoding(ranks, SPLIT_PATTERN).decode_bytes
        return pa.array([decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in lists], pa.binary())

    return unpacked(packed(df, decoded=raw(F.col(ids))), decoded="decoded")
