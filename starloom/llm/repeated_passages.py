"""Remove long passages that an earlier document has already.

A run of ``window`` consecutive words is an edge of a de Bruijn graph whose
nodes are the runs one word shorter. Only edges that occur in several documents
matter, and they are found in steps that each move little data:

1. Every edge has a marker, the smallest hash among its runs of
   ``MARKER_WORDS`` words. Neighbouring edges mostly share their marker, so a
   document has one marker for about twenty words. Equal edges have equal
   markers; a marker found in one document only rules all its edges out.
2. The remaining edges are grouped by hash; the smallest (document, position)
   is the source of each.
3. Edges that follow each other both in a document and in its source form a
   path without branches, which is compacted to one span with the coordinates
   of its source.

Whole copies are settled beforehand by the hash of all their words. Edges are
told apart by 128 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.words import (
    list_column, mix, phrase_hashes, pieces, runs_inside, sums_by_text, utf8, word_hashes,
)
from starloom.session import materialize

MARKER_WORDS = 10
_LAST = (1 << 63) - 1
_OTHER = np.uint64(0xC2B2AE3D27D4EB4F)
_SPANS = "array<struct<start:int,end:int,source_id:bigint,source_start:int>>"


def _markers(words: np.ndarray, window: int) -> np.ndarray:
    """For each window of words, the smallest hash among its runs of MARKER_WORDS words."""
    size = min(MARKER_WORDS, window)
    least, have, want = phrase_hashes(words, size), 1, window - size + 1
    while have < want and len(least):
        step = min(have, want - have)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        have += step
    return least


def _summaries(window: int):
    """Per document: number of words, hash of all words, and the markers of its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words, first = word_hashes(*utf8(piece.column("text")))
            place = np.arange(len(words), dtype=np.uint64) - np.repeat(first[:-1], np.diff(first)).astype(np.uint64)
            at, counts = runs_inside(first, window)
            markers = _markers(words, window)[at]
            new = np.ones(len(markers), bool)
            new[1:] = markers[1:] != markers[:-1]
            heads = (np.cumsum(counts) - counts)[counts > 0]
            new[heads] = True
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("id"),
                    piece.column("text_key"),
                    pa.array(np.diff(first)),
                    pa.array(sums_by_text(mix(words + place * _OTHER), first).view(np.int64)),
                    pa.array(sums_by_text(mix(words * _OTHER + place), first).view(np.int64)),
                    list_column(markers[new].view(np.int64), sums_by_text(new.astype(np.int64), _heads(counts))),
                ],
                names=["id", "text_key", "n_words", "key_1", "key_2", "markers"],
            )

    return run


def _heads(counts: np.ndarray) -> np.ndarray:
    out = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=out[1:])
    return out


def _edges(window: int):
    """The windows of a document that have one of the given markers: hash, document and position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words, first = word_hashes(*utf8(piece.column("text")))
            at, counts = runs_inside(first, window)
            row = np.repeat(np.arange(len(piece)), counts)
            wanted = piece.column("markers")
            keys = np.asarray(wanted.flatten()).view(np.uint64)
            owner = np.repeat(np.arange(len(piece), dtype=np.uint64), np.asarray(wanted.value_lengths().fill_null(0)))
            markers = _markers(words, window)[at]
            found = np.isin(mix(markers + row.astype(np.uint64) * _OTHER), mix(keys + owner * _OTHER))
            at, row = at[found], row[found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(phrase_hashes(words, window)[at].view(np.int64)),
                    pa.array(phrase_hashes(words ^ _OTHER, window)[at].view(np.int64)),
                    piece.column("id").take(pa.array(row)),
                    piece.column("text_key").take(pa.array(row)),
                    pa.array((at - first[row]).astype(np.int32)),
                ],
                names=["edge_1", "edge_2", "id", "text_key", "place"],
            )

    return run


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find the words covered by a window that also starts in a document with a smaller id.

    ``docs`` has the columns id (bigint, never null), text_key and text. Returns id,
    text_key and ``spans``, for documents that have any: word positions from ``start``
    up to ``end`` (exclusive), with the place where the passage starts in its source.
    Spans of one document may overlap.
    """
    seen = materialize(
        docs.mapInArrow(
            _summaries(window),
            "id bigint, text_key bigint, n_words bigint, key_1 bigint, key_2 bigint, markers array<bigint>",
        )
    ).where(F.col("n_words") >= window)
    copied = seen.groupBy("key_1", "key_2").agg(
        F.min("id").alias("source_id"), F.count(F.lit(1)).alias("n")
    ).where("n > 1").drop("n")
    known = seen.join(copied, ["key_1", "key_2"], "left")
    is_copy = F.coalesce(F.col("source_id") < F.col("id"), F.lit(False))
    copies = known.where(is_copy).select(
        "id", "text_key", F.lit(0).alias("start"), F.col("n_words").cast("int").alias("end"),
        "source_id", F.lit(0).alias("source_start"),
    )
    marked = known.where(~is_copy).select("id", "text_key", F.explode("markers").alias("marker"))
    shared = marked.groupBy("marker").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    candidates = (
        marked.join(shared.select("marker"), "marker")
        .groupBy("id", "text_key").agg(F.collect_list("marker").alias("markers"))
    )
    touched = materialize(docs.join(candidates, ["id", "text_key"]))
    edges = touched.mapInArrow(
        _edges(window), "edge_1 bigint, edge_2 bigint, id bigint, text_key bigint, place int"
    )
    sources = edges.groupBy("edge_1", "edge_2").agg(
        F.min("id").alias("source_id"), F.max("id").alias("high"), F.min_by("place", F.struct("id", "place")).alias("source_start")
    ).where("source_id < high").drop("high")
    repeated = edges.join(sources, ["edge_1", "edge_2"]).where("source_id < id")
    in_order = Window.partitionBy("id", "text_key").orderBy("place")
    follows = (
        (F.lag("place").over(in_order) == F.col("place") - 1)
        & (F.lag("source_id").over(in_order) == F.col("source_id"))
        & (F.lag("source_start").over(in_order) == F.col("source_start") - 1)
    )
    paths = (
        repeated.withColumn("opens", F.when(follows, 0).otherwise(1))
        .withColumn("path", F.sum("opens").over(in_order))
        .groupBy("id", "text_key", "path")
        .agg(
            F.min("place").alias("start"), (F.max("place") + window).alias("end"),
            F.min("source_id").alias("source_id"), F.min("source_start").alias("source_start"),
        )
        .drop("path")
    )
    return (
        paths.unionByName(copies)
        .groupBy("id", "text_key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end", "source_id", "source_start"))).alias("spans"))
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        kept, totals, removed = [], [], []
        for text, spans in zip(piece.column("text"), piece.column("spans")):
            words = (text.as_py() or "").encode().split()
            total = len(words)
            if spans.is_valid and len(spans):
                covered = np.zeros(total, bool)
                for span in spans.as_py():
                    covered[span["start"] : span["end"]] = True
                words = [words[i] for i in np.flatnonzero(~covered)]
            kept.append(b" ".join(words).decode())
            totals.append(total)
            removed.append(total - len(words))
        yield pa.RecordBatch.from_arrays(
            [
                piece.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(kept, pa.string()), piece.column("spans"),
            ],
            names=["doc_id", "n_words", "n_removed", "kept_text", "spans"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Documents without the passages of ``window`` words or more that earlier documents have.

    Reads the columns doc_id (bigint) and text; words are runs of characters other
    than ASCII white space. A word goes if a window of ``window`` consecutive words
    that covers it also starts in a document with a smaller doc_id; windows are
    judged on the input texts. Returns one row per input row: doc_id, n_words,
    n_removed, kept_text (the other words joined by one space) and the removed
    spans with their sources (null if none).

    Null and empty texts have no words. Rows without a doc_id come last: they lose
    passages that identified documents have, and no document loses words to them.
    Rows that share a doc_id are never each other's source. Other columns are ignored.
    """
    read = docs.select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(_LAST)).alias("id"), F.xxhash64("text").alias("text_key")
    )
    spans = repeated_spans(read.select("id", "text_key", "text"), window)
    return (
        read.join(spans, ["id", "text_key"], "left")
        .select("doc_id", "text", F.col("spans").cast(_SPANS))
        .mapInArrow(_cut, f"doc_id bigint, n_words bigint, n_removed bigint, kept_text string, spans {_SPANS}")
    )
