"""SentencePiece ids of texts, where the distinct words of many texts are segmented once.

SentencePiece marks each space, and no piece of the models used here goes on over a mark after other
characters.  So a text falls apart into marked words (marks and what follows up to the next mark) that are
segmented on their own.  A block of texts becomes a table of its distinct words and the place of every word
there; the words of the table are segmented, and their ids are put back by place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelframe.llm.common import packed, unpacked
from reelframe.llm.text_blocks import coded, text_blocks

#: Stands for a space; a text may hold it as well, to the same effect.
MARK = "▁"
WORD = re.compile(f"[ {MARK}]*[^ {MARK}]+|[ {MARK}]+")
#: Ids that are decoded at once.
PART_IDS = 1 << 20


@lru_cache(maxsize=2)
def _processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def load_model(path: str) -> bytes:
    """The model file's bytes, if its pieces stay between marks and texts are only marked, not changed."""
    with open(path, "rb") as f:
        model = f.read()
    processor = _processor(model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
        raise ValueError(f"{path} has pieces that reach over a space")
    if processor.normalize(" A  ﬁ ") != f"{MARK * 2}A{MARK * 2}ﬁ{MARK}":
        raise ValueError(f"{path} changes texts before it segments them")
    return model


def marked_words(text: str | None) -> list[str]:
    """The marked words of a text, the first with the mark that every text opens with; none if it is empty."""
    return WORD.findall(" " + text) if text else []


def segment(words: list[str], processor: SentencePieceProcessor) -> pa.ListArray:
    """Ids of each marked word."""
    # Another word before it keeps the processor from adding a mark of its own.
    opening = len(processor.encode("."))
    ids = [np.array(i[opening:], dtype=np.int32) for i in processor.encode(["." + w for w in words], num_threads=1)]
    ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, dtype=np.int32), *ids])))


def _block_ids(texts: pa.Array, processor: SentencePieceProcessor) -> pa.ListArray:
    """Ids of each text of a block."""
    words, places, ends = coded([marked_words(t) for t in texts.to_pylist()], pa.string())
    ids = segment(words.to_pylist(), processor).take(pa.array(places))
    after = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))])
    return pa.ListArray.from_arrays(pa.array(after[ends], pa.int32()), ids.flatten())


def encode_pieces(df: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``ids``, the SentencePiece ids of the whole text, without begin and end.

    ``model`` is what :func:`load_model` returns.  Null and empty texts have no ids.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        blocks = [_block_ids(part["text"], _processor(model)) for part in text_blocks([batch])]
        return pa.concat_arrays(blocks) if blocks else pa.array([], pa.list_(pa.int32()))

    return unpacked(packed(df, ids=ids(F.col(text))), ids="ids")


def decode_pieces(df: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for (empty for a null list)."""
    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        processor = _processor(model)
        return pa.array(["".join(decoded_parts(x.values.to_numpy() if x.is_valid else [], processor))
                         for x in lists], pa.string())

    return unpacked(packed(df, decoded=decoded(F.col(ids))), decoded="decoded")


def decoded_parts(ids: np.ndarray, processor: SentencePieceProcessor, size: int = PART_IDS) -> Iterator[str]:
    """The text of the ids, in parts that begin with a mark."""
    at = 0
    while at < len(ids):
        end = at + size
        while end < len(ids) and not processor.id_to_piece(int(ids[end])).startswith(MARK):
            end += 1
        # The processor drops the mark that a text opens with.
        yield (" " if at else "") + processor.decode(ids[at:end].tolist())
        at = end
