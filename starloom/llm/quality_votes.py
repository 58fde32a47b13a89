"""Score text quality by the votes of the most similar labelled documents.

A document's terms are the kinds of any three characters in a row (letter, capital,
digit, space, symbol, ...) and how often words recur right after each other. Latent
semantic analysis of a bounded sample of labelled documents turns these counts into
short vectors. The labelled vectors are sent to every task, which computes the exact
cosine similarity of each of its documents to all of them, a block of documents at a
time, and lets the nearest ones vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.samples import sample_ids
from starloom.llm.words import pieces, utf8, word_hashes

SAMPLE = 4000
DIMENSIONS = 64
NEIGHBOURS = 15
ROWS_AT_ONCE = 500
LAGS = 4
_KINDS = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r\t", b".", b",", b"!?",
    b"|", b"#$%&*", b"()[]{}<>", b"-_'\"", b"/\\:;@=+~^`", bytes(range(128, 256)),
]
_TERMS = 16**3 + LAGS


def _kind_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for number, members in enumerate(_KINDS, 1):
        table[np.frombuffer(members, np.uint8)] = number
    return table


def term_counts(texts: pa.Array) -> np.ndarray:
    """One row of term counts, as logarithms, for each text."""
    data, offsets = utf8(texts)
    kinds = _kind_table()[data]
    rows = len(texts)
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    inside = owner[2:] == owner[:-2]
    codes = (kinds[:-2] << 8 | kinds[1:-1] << 4 | kinds[2:])[inside] if len(kinds) > 2 else kinds[:0]
    flat = [owner[2:][inside] * _TERMS + codes]
    words, first = word_hashes(data, offsets)
    speaker = np.repeat(np.arange(rows), np.diff(first))
    for lag in range(1, LAGS + 1):
        again = np.flatnonzero((words[lag:] == words[:-lag]) & (speaker[lag:] == speaker[:-lag]))
        flat.append(speaker[again] * _TERMS + 16**3 + lag - 1)
    counts = np.bincount(np.concatenate(flat), minlength=rows * _TERMS).reshape(rows, _TERMS)
    return np.log1p(counts.astype(np.float32))


@dataclass
class QualityVotes:
    """A fitted model: term weights and axes of the latent space, labelled vectors and their labels."""

    used: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        vectors = counts[:, self.used] @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of similarity that good neighbours have; all that tie for the last place vote.

        Votes of the rarer label count more, by the root of how much rarer it is.
        """
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        similar = self.place(counts) @ self.vectors.T
        nearest = min(NEIGHBOURS, similar.shape[1])
        last = np.partition(similar, -nearest, axis=1)[:, -nearest]
        votes = np.where(similar >= last[:, None], np.maximum(similar, 0), 0).astype(np.float64)
        good, bad = votes @ self.labels, votes @ (1 - self.labels)
        bad *= np.sqrt(max(1, self.labels.sum()) / max(1, (1 - self.labels).sum()))
        return np.clip(good / np.maximum(good + bad, 1e-12), 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityVotes:
    """Fit the model to at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad; other rows
    are ignored). What reaches the driver is bounded: one row of term counts for each
    sampled document.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)")
    chosen = sample_ids(usable.select("doc_id", F.col("quality").cast("int").alias("quality")), "doc_id", sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            for begin in range(0, len(piece), ROWS_AT_ONCE):
                part = piece.slice(begin, ROWS_AT_ONCE)
                counts = [row.astype("<f2").tobytes() for row in term_counts(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(counts, pa.binary())], names=["quality", "counts"])

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.length("text") > 0)
        .select("quality", "text").mapInArrow(run, "quality int, counts binary").collect()
    )
    if not rows:
        return QualityVotes(np.zeros(0, int), np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0))
    rows.sort(key=lambda r: (r[1], r[0]))
    counts = np.stack([np.frombuffer(r[1], "<f2").astype(np.float32) for r in rows])
    found_in = (counts > 0).sum(axis=0)
    used = np.flatnonzero(found_in)
    rarity = (np.log((1 + len(rows)) / (1 + found_in[used])) + 0.3).astype(np.float32)
    weighted = counts[:, used] * rarity
    weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    model = QualityVotes(used, rarity[:, None] * axes[:, ::-1][:, :DIMENSIONS], np.zeros((0, 0)), np.array([float(r[0]) for r in rows]))
    model.vectors = model.place(counts)
    return model


def score_quality(docs: DataFrame, model: QualityVotes) -> DataFrame:
    """The quality score of every text, from 0 to 1: doc_id and score, one row per input row.

    Only the text is looked at. Null and empty texts score 0; without any labelled
    document the others score 0.5. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            for begin in range(0, len(piece), ROWS_AT_ONCE):
                part = piece.slice(begin, ROWS_AT_ONCE)
                scores = np.where(np.diff(utf8(part.column("text"))[1]) > 0, model.score(term_counts(part.column("text"))), 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def keep_good_texts(docs: DataFrame, model: QualityVotes, least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            for begin in range(0, len(piece), ROWS_AT_ONCE):
                part = piece.slice(begin, ROWS_AT_ONCE)
                filled = np.diff(utf8(part.column("text"))[1]) > 0
                yield part.filter(pa.array(filled & (model.score(term_counts(part.column("text"))) >= least)))

    return docs.mapInArrow(run, docs.schema)
