"""Join documents whose sets of word n-grams are similar, with Bayesian pruning.

Candidates come from MinHash bands. Comparing a pair stops as soon as the hash
values seen so far make it improbable that its Jaccard similarity reaches the
threshold; every surviving pair is verified exactly.

No row is ever made for a pair. Texts that are equal are one node. Nodes that
share a band are linked to the smallest node of that band, the connected groups
of these links are dealt into blocks of bounded size, and one task compares the
nodes of one block, or of two blocks of the same group, in arrays. What leaves a
task is one row per node: how many similar documents it found there, and the
smallest node it is connected with. Thousands of near copies thus cost
arithmetic on a few blocks, not millions of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_groups
from starloom.llm.words import mix, phrase_hashes, pieces, ranges, runs_inside, utf8, word_hashes
from starloom.session import materialize

BANDS, BAND_VALUES = 32, 5
HASHES = BANDS * BAND_VALUES
CHECK_EVERY = 16
BLOCK_NODES = 1500
BLOCK_BYTES = 8 << 20
_UNNAMED = 1 << 62
_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64) + np.uint64(1 << 40)) >> np.uint64(32)).astype(np.uint32)


def _shingles(piece: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each text, and how many each text has.

    A text with fewer words than an n-gram has one shingle: all its words.
    """
    words, first = word_hashes(*utf8(piece.column("text")))
    at, counts = runs_inside(first, size)
    places, grams = [at], [phrase_hashes(words, size)[at]]
    for n in range(1, size):
        short = np.diff(first) == n
        places.append(first[:-1][short])
        grams.append(phrase_hashes(words, n)[places[-1]])
        counts[short] = 1
    return np.concatenate(grams)[np.argsort(np.concatenate(places), kind="stable")], counts


def _signatures(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash values, one row for each text that has shingles."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    heads = (np.cumsum(counts) - counts)[counts > 0]
    out = np.empty((HASHES, len(heads)), np.uint32)
    for i in range(HASHES):
        out[i] = np.minimum.reduceat(short * _FACTORS[i] + _SHIFTS[i], heads) if len(heads) else 0
    return np.ascontiguousarray(out.T)


def _bands(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            grams, counts = _shingles(piece, size)
            signs = _signatures(grams, counts).astype(np.uint64).reshape(-1, BANDS, BAND_VALUES)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signs.shape[:2])
            for i in range(BAND_VALUES):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signs[:, :, i])
            offsets = np.zeros(len(piece) + 1, np.int32)
            np.cumsum(np.where(counts > 0, BANDS, 0), out=offsets[1:])
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("copy_key"), pa.array(np.diff(utf8(piece.column("text"))[1])), bands],
                names=["id", "copy_key", "n_bytes", "bands"],
            )

    return run


@lru_cache(maxsize=4)
def _least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """How many of the first n hash values must agree for a pair to stay a candidate.

    With a uniform prior, the probability that the similarity reaches t after m of n
    values agree is that of at most m successes in n + 1 trials of probability t.
    """
    out = {}
    for n in range(CHECK_EVERY, HASHES + 1, CHECK_EVERY):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out[n] = m
    return out


def _prune(signs: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float, tolerance: float):
    """The pairs that no check of the hash values seen so far rules out."""
    matches = np.zeros(len(left), np.int32)
    for n, least in _least_matches(threshold, tolerance).items():
        part = signs[:, n - CHECK_EVERY : n]
        matches += (part[left] == part[right]).sum(axis=1, dtype=np.int32)
        stay = matches >= least
        left, right, matches = left[stay], right[stay], matches[stay]
    return left, right


def _least_linked(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the smallest node it is connected with."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share, by products of blocks of an incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for begin in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [begin, begin + width])
        matrix = np.zeros((len(sets), min(width, int(shared.sum()) - begin)), np.float32)
        matrix[owner[a:b], column[a:b] - begin] = 1
        out += matrix @ matrix.T
    return out


def _pairs(group: np.ndarray, block: np.ndarray, crossing: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs to compare, about a million at a time: nodes of one group, or across two blocks of it."""
    if crossing:
        order = np.argsort(block, kind="stable")
        middle = int((block == block.min()).sum())
        begins, ends = np.full(middle, middle), np.full(middle, len(order))
    else:
        order = np.argsort(group, kind="stable")
        bounds = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0, True])
        begins, ends = np.arange(1, len(order) + 1), np.repeat(bounds[1:], np.diff(bounds))
    counts = ends - begins
    total = np.cumsum(counts)
    at = 0
    while at < len(counts):
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + 1_000_000, "right")))
        yield order[np.repeat(np.arange(at, end), counts[at:end])], order[ranges(begins[at:end], counts[at:end])]
        at = end


def _compare(size: int, threshold: float, tolerance: float):
    """Compare the nodes of one unit of work; per node, count the similar documents and name the least linked node."""

    def run(table: pa.Table) -> pa.Table:
        _, once = np.unique(np.asarray(table.column("copy_key")).astype(str), return_index=True)
        table = table.take(pa.array(once)).sort_by("id").combine_chunks()
        ids, copies, group, block = (np.asarray(table.column(c)) for c in ("id", "copies", "group", "block"))
        sets, signs = [], []
        for piece in pieces(table.to_batches()):
            grams, counts = _shingles(piece, size)
            signs.append(_signatures(grams, counts))
            ends = np.cumsum(counts)
            sets += [np.unique(grams[e - c : e]) for e, c in zip(ends, counts)]
        signs, lengths = np.concatenate(signs), np.array([len(s) for s in sets])
        crossing = table.column("low")[0] != table.column("high")[0]
        likely = [_prune(signs, a, b, threshold, tolerance) for a, b in _pairs(group, block, crossing)]
        left, right = (np.concatenate(x) for x in zip(*likely or [(lengths[:0], lengths[:0])]))
        label = _least_linked(len(ids), left, right)
        nodes = np.unique(np.concatenate([left, right]))
        nodes = nodes[np.argsort(label[nodes], kind="stable")]
        links, found = np.zeros(len(ids), np.int64), [(left[:0], right[:0])]
        for near in np.split(nodes, np.flatnonzero(np.diff(label[nodes])) + 1) if len(nodes) else []:
            both = _overlaps([sets[i] for i in near]).astype(np.float64)
            similar = both >= threshold * (lengths[near][:, None] + lengths[near] - both) - 1e-9
            np.fill_diagonal(similar, False)
            if crossing:
                similar &= block[near][:, None] != block[near]
            links[near] = similar @ copies[near]
            found.append(tuple(near[x] for x in np.nonzero(similar)))
        root = _least_linked(len(ids), *(np.concatenate(x) for x in zip(*found)))
        return pa.table({"id": ids, "root": ids[root], "links": links})

    return run


def _units(nodes: DataFrame) -> DataFrame:
    """Deal the members of linked groups into units of work of bounded size.

    Small groups share units; a large group is dealt into blocks by hash, and
    each of its blocks meets itself and every other block in a unit of its own.
    """
    totals = nodes.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum("n_bytes").alias("bytes")).select(
        "group", "n", "bytes",
        F.greatest(F.ceil(F.col("n") / BLOCK_NODES), F.ceil(F.col("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"),
    )
    small = totals.where("blocks <= 1").agg(
        F.greatest(F.ceil(F.sum("n") / (2 * BLOCK_NODES)), F.ceil(F.sum("bytes") / BLOCK_BYTES))
    ).first()[0]
    dealt = nodes.join(totals.select("group", "blocks"), "group")
    alone = dealt.where("blocks <= 1").select(
        "id", "copy_key", "copies", "group", F.lit(0).alias("block"),
        F.pmod(F.xxhash64("group"), F.lit(int(small or 1))).alias("unit"), F.lit(-1).alias("low"), F.lit(-1).alias("high"),
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    split = (
        dealt.where("blocks > 1").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "id", "copy_key", "copies", "group", "block", F.col("group").alias("unit"),
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        )
    )
    return alone.unionByName(split)


def similar_documents(docs: DataFrame, threshold: float = 0.8, size: int = 5, tolerance: float = 1e-6) -> DataFrame:
    """Group documents that are linked by similar texts.

    Reads the columns doc_id (bigint) and text. Two documents are linked if the sets
    of ``size``-word runs of their texts have a Jaccard similarity of ``threshold`` or
    more; words are runs of characters other than ASCII white space. A pair is given
    up early once the probability that it reaches the threshold is below
    ``tolerance``. Returns one row per input row: doc_id, class_id (the smallest
    doc_id among all documents connected by links; its own if it has none) and n_links
    (how many other documents are linked to it, copies included).

    A text with fewer than ``size`` words counts as one run. Texts without words,
    null included, are linked to nothing. Rows without a doc_id take part under a
    number from 2^62 on, made from their text, which is their class_id if no
    identified document is connected. Rows that share a doc_id count as one document
    with several texts. Other columns are ignored.
    """
    unnamed = F.lit(_UNNAMED) + F.pmod(F.xxhash64("text"), F.lit(_UNNAMED - 1))
    read = docs.select(
        "doc_id", F.coalesce("doc_id", unnamed).alias("id"), F.md5(F.coalesce("text", F.lit(""))).alias("copy_key"), "text"
    )
    seen = materialize(
        read.select("id", "copy_key", "text")
        .mapInArrow(_bands(size), "id bigint, copy_key string, n_bytes bigint, bands array<bigint>")
        .where(F.size("bands") > 0)
    )
    nodes = materialize(
        seen.groupBy("copy_key").agg(
            F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
            F.first("n_bytes").alias("n_bytes"), F.first("bands").alias("bands"),
        )
    )
    banded = nodes.select("id", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    groups = connected_groups(
        banded.join(heads, "band").where("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b"))
    )
    linked = materialize(_units(
        nodes.drop("bands").join(groups.withColumnRenamed("node", "id"), "id")
    ))
    compared = materialize(
        read.drop("doc_id").join(linked.hint("merge"), ["id", "copy_key"])
        .groupBy("unit", "low", "high")
        .applyInArrow(_compare(size, threshold, tolerance), "id bigint, root bigint, links bigint")
    )
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_groups(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = (
        nodes.select("copy_key", "id", "copies")
        .join(links, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "copy_key", F.coalesce("group", "id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return read.select("doc_id", "id", "copy_key").join(known, "copy_key", "left").select(
        "doc_id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")
    )


def one_of_each(docs: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """The rows of ``docs``, with all their columns, but only one of each group linked by similar texts.

    Texts are compared as in :func:`similar_documents`, each row for itself: of equal rows,
    of rows with one doc_id and of rows without one only one stays, too, if their texts are
    similar. It is the row with the smallest doc_id of its group. Rows whose text has no
    words all stay.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("document")))
    texts = rows.select(F.col("number").alias("doc_id"), F.col("document.text").alias("text"))
    linked = similar_documents(texts, threshold, size).where("n_links > 0").withColumnRenamed("doc_id", "number")
    linked = materialize(linked.join(rows.select("number", "document.doc_id"), "number"))
    first = linked.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number"))["number"].alias("number"))
    others = linked.join(first, "number", "left_anti").select("number")
    return rows.join(others, "number", "left_anti").select("document.*")
