"""The corpus operators applied to the tables of a folder.

Every function takes a session and the folder that holds the Parquet tables, works on the whole
table, and returns one row per document, page, file or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.byte_bpe import decode_ids, encode_texts
from reelframe.llm.collocations import top_collocations
from reelframe.llm.lexical_search import best_documents
from reelframe.llm.mixing import mix_sources
from reelframe.llm.piece_bpe import decode_pieces, encode_pieces, load_model
from reelframe.llm.quality_model import score_texts, train_quality_model
from reelframe.llm.quality_rules import judge_quality
from reelframe.llm.secret_scan import scan_secrets
from reelframe.llm.sharding import shuffle_into_shards
from reelframe.llm.simhash import near_duplicate_groups
from reelframe.llm.url_rules import judge_urls
from reelframe.llm.vector_topk import top_matches

SHARDS = 40
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
#: Rules by host and start of the path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file, in ``folder`` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def rank_file(folder: str | None = None) -> str:
    """Path of the token ranks."""
    return tokenizer_file(RANK_FILE, folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document after a uniform shuffle into 40 shards, with the size in bytes
    and the checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product, of every vector whose id is a multiple of 50."""
    return top_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the plain kinds, a digest of their places, and all places."""
    found = scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    plain = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones.

    A checksum of the id decides which documents are held out.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_quality_model(docs, _table(spark, folder, "labels").where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                           (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page.

    Further rules are mined from the labels of equal id: poor or toxic texts speak for a block.
    """
    labels = _table(spark, folder, "labels").select(
        F.col("doc_id").alias("page_id"), F.when((F.col("quality") == 0) | (F.col("toxic") == 1), "block").otherwise("allow").alias("label"))
    pages = _table(spark, folder, "pages").select("page_id", "url").join(labels, "page_id", "left")
    return judge_urls(pages, URL_RULES, label="label").drop("url", "label")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the bytes they decode to."""
    ranks = rank_file()
    encoded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and a digest of the text they decode to."""
    model = load_model(tokenizer_file(PIECE_MODEL))
    encoded = encode_pieces(_table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode_pieces(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150 % of the corpus takes of every document."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of two or three words of every language."""
    return top_collocations(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by rare terms."""
    return best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
