"""Removing boilerplate: lines that many documents share. Only built-in functions are used."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from footfall.functions.once import once
from footfall.llm.rows import digest, pack, unpack
from footfall.operators.joins import join_skewed
from footfall.sources.scratch import Scratch, materialize


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove from every `text` the lines found in at least `min_documents` documents; add `n_lines` and `n_dropped`.

    Lines end at line feeds, and are compared without the ASCII white space at their ends and with A-Z lower-cased.
    Those that are then shorter than `min_length` always stay. The other lines keep their order and spelling.

    A null text is one empty line and stays null; a text that loses all its lines becomes empty. Every row is
    returned, but rows equal in `doc_id`, null or not, and `text` count as one document. Other columns pass through
    unless they are named like a result.

    Only hashes and positions are exploded. The texts are shuffled at most once, by a key that is unique to each.
    """
    identity = struct(col("doc_id").alias("id"), xxhash64("text").alias("hash"))
    lines = (
        docs.select(identity.alias("document"), "text")
        .select(
            "document", posexplode(_split_lines(col("text"))).alias("position", "line")
        )
        .select(
            "document",
            "position",
            once(btrim("line", lit(string.whitespace))).alias("line"),
        )
        .filter(length(substring("line", 1, min_length)) >= min_length)
        .select("document", "position", digest(_ascii_lower(col("line"))).alias("key"))
    )
    with Scratch(docs.sparkSession, "lines") as scratch:
        lines = scratch.keep(lines)
        documents = lines.groupBy("key").agg(
            count_distinct("document").alias("documents")
        )
        common = scratch.keep(
            documents.filter(col("documents") >= min_documents).select("key")
        )
        doomed = join_skewed(lines, common, "key", "left_semi")
        dropped = materialize(
            doomed.groupBy("document").agg(collect_set("position").alias("dropped")),
            "lines",
        )

    marked = pack(docs, document=identity).join(dropped, "document", "left")
    marked = marked.withColumn("lines", once(_split_lines(col("row.text"))))
    staying = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    rebuilt = array_join(
        transform(staying, lambda position: col("lines")[position]), "\n"
    )
    return unpack(
        marked,
        text=when(col("dropped").isNull(), col("row.text")).otherwise(rebuilt),
        n_lines=size("lines").cast("long"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
    )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _ascii_lower(line: Column) -> Column:
    """`lower` is many times as fast as `translate`, but equals it only on ASCII."""
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(line) == octet_length(line), lower(line)).otherwise(translated)
