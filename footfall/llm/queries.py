"""Predefined queries that run each operator with its default settings over a full table in `data_dir`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from footfall.llm import forest, line_dedup, mixing, pieces, token_shards, warc
from footfall.llm.class_model import ClassModel
from footfall.llm.hash_index import HashIndex
from footfall.llm.language import LanguageModel
from footfall.llm.near_dedup import NearDuplicates
from footfall.sources.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def _table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the held-out fold. A null id gives null, which also excludes it from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, and read back each document's offset, length and checksum."""
    shard_dir = scratch_path(spark, "tokens")
    token_shards.write_shards(
        _table(spark, data_dir), shard_dir, WORD_TOKENIZER, END_ID
    )
    stored = token_shards.read_documents(spark, shard_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class bigram model trained on 90% of the documents."""
    docs = _table(spark, data_dir)
    held_out = _in_fold(0, 10)
    scores = ClassModel.fit(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using two thirds of the documents as the training split."""
    docs = _table(spark, data_dir)
    held_out = _in_fold(1, 3)
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    encoded = pieces.encode(
        _table(spark, data_dir).select("doc_id", "text"), PIECE_MODEL
    )
    return encoded.select("doc_id", "n_tokens", "round_trip", "ids")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a digest of the remaining text."""
    cleaned = line_dedup.drop_common_lines(_table(spark, data_dir))
    text_digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", text_digest.alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the first document with identical text and the size of the duplicate group."""
    docs = _table(spark, data_dir)
    index = HashIndex.build(docs, scratch_path(spark, "hash-index"))
    return index.mark(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return (
        NearDuplicates()
        .mark(_table(spark, data_dir))
        .select("doc_id", "class_id", "class_size", "kept")
    )


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, and read back each page's record."""
    archive_dir = scratch_path(spark, "archive")
    warc.write_archives(_table(spark, data_dir, "pages"), archive_dir)
    stored = warc.read_archives(spark, archive_dir)
    return stored.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch in which each source's share is proportional to the square root of its size."""
    return mixing.mix_sources(_table(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings")
    index_dir = scratch_path(spark, "forest")
    forest.build_index(vectors, index_dir)
    return forest.search(vectors.filter("vec_id % 20 = 0"), index_dir)
