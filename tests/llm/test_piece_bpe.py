"""SentencePiece ids by distinct words against the library on whole texts (all rows are made up for the tests)."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from reelframe.llm import piece_bpe, queries
from reelframe.llm.text_blocks import text_blocks

TEXTS = ["The quick brown fox", "  two  leading spaces", "ends with one ", "ends with more   ", " ", "   ", "", None,
         "a▁b ▁c▁▁ d", "tabs\tand\nbreaks \n\n x", "漢字 🙂 é́ ﬁ \x00 \x01", "<s> </s> <unk> <0x0A>", "word " * 3000, "x" * 5000,
         "a" + " " * 3000 + "b", "The quick brown fox", "​   ﻿"]


@pytest.fixture(scope="module")
def model():
    return piece_bpe.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_equal_the_library_and_decode(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], "n int, text string, `a.b` string, Ids string")
    for parts in (1, 3):
        out = piece_bpe.decode_pieces(piece_bpe.encode_pieces(df.repartition(parts), model), model)
        assert out.columns == ["n", "text", "a.b", "ids", "decoded"]
        rows = {r.n: r for r in out.collect()}
        assert len(rows) == len(TEXTS)
        for i, t in enumerate(TEXTS):
            ids = library.encode(t or "")
            assert rows[i]["ids"] == ids, t
            assert rows[i].decoded == library.decode(ids), t
    assert piece_bpe.encode_pieces(df.select("text"), model).count() == len(TEXTS)
    assert piece_bpe.encode_pieces(df.limit(0), model).count() == 0


def test_blocks_are_cut_by_characters(model):
    library = SentencePieceProcessor(model_proto=model)
    parts = list(text_blocks([pa.RecordBatch.from_pydict({"text": TEXTS})], most=20))
    assert len(parts) > 5 and all(len(p) == 1 or sum(len(t or "") for t in p["text"].to_pylist()) <= 20 for p in parts)
    ids = [ids for part in parts for ids in piece_bpe._block_ids(part["text"], library).to_pylist()]
    assert ids == [library.encode(t or "") for t in TEXTS]


def test_long_lists_decode_in_parts(model):
    library = SentencePieceProcessor(model_proto=model)
    for text in TEXTS:
        ids = np.array(library.encode(text or ""), dtype=np.int32)
        for size in (1, 7):
            assert "".join(piece_bpe.decoded_parts(ids, library, size)) == library.decode(ids.tolist())


def test_digests_of_documents(spark, data_dir):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    folder = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.document_pieces(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
