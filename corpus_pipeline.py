"""Pipeline that turns raw documents into a shuffled, tokenised training mix.

Each stage consumes the output of the previous one. All stages except the last preserve their input columns exactly,
including any extra columns, and every stage returns an empty result for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import language, line_dedup, mixing, pieces
from footfall.llm.near_dedup import NearDuplicates
from footfall.llm.queries import PIECE_MODEL
from footfall.llm.rows import apply_preserving_columns
from footfall.sources.scratch import Scratch, materialize
from footfall.spark import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose top language is more probable than all others combined, using a model fit on their labels.

    Texts that are null or contain no letters are dropped, and all rows are dropped if none has a `lang`. Other nulls
    have no effect, and duplicate rows get the same result.
    """
    return language.filter_by_language_score(docs, language.LanguageModel.fit(docs))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop documents with no lines left.

    `n_chars` is recomputed. Null and empty texts are unchanged. Duplicate rows are kept but counted only once.
    """

    def clean(texts: DataFrame) -> DataFrame:
        cleaned = line_dedup.drop_common_lines(texts).filter("n_dropped < n_lines")
        return cleaned.selectExpr("*", "bigint(length(text)) AS n_chars")

    return apply_preserving_columns(
        docs, clean, reads=["doc_id", "text"], updates=["text", "n_chars"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates.

    The document with the smallest `doc_id` (nulls last) is kept, as a single row even if it is duplicated. Null, empty
    and blank texts form one cluster.
    """
    return NearDuplicates().drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source so its share is proportional to the square root of its size, then shuffle.

    A null source is treated as its own source, and null or empty texts as ordinary documents. Duplicate rows are
    sampled identically.
    """
    return apply_preserving_columns(
        docs, mixing.mix_sources, reads=["doc_id", "text", "source"]
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece `ids`, `n_tokens` and a `round_trip` flag for lossless decoding.

    Every row is encoded, and a null or empty text has no ids. Other columns are kept unless they use one of these names.
    """
    return pieces.encode(docs, PIECE_MODEL).drop("text")


STAGES = [
    ("identify_language", identify_language),
    ("drop_common_lines", drop_common_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark, "corpus") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a shuffled, tokenised training mix."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
