"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

The bits of a fingerprint are cut into segments that form a ring. If two
fingerprints differ in at most ``LIMIT`` bits, then from some segment on, every chain
of consecutive segments stays within its proportional share of that budget. With
five segments and two bits this means: the first two segments of the chain are
equal, the first four differ in one bit at most, so the third or the fourth is
equal too. Those three equal segments are the key under which candidates meet; the
chain's differences are counted next, and only what stays within the budget is
compared in full.

Many fingerprints may share a key. Then the bits that the key leaves open form a
smaller ring and give a second key; after that no more than a few thousand
different fingerprints can be left together, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_groups
from starloom.llm.near_duplicates import _least_linked
from starloom.llm.words import pieces, ranges
from starloom.session import materialize

BITS, SEGMENTS, LIMIT = 64, 5, 2
BUCKET = 2048
PAIRS_AT_ONCE = 1_000_000
_PHRASE, _SEED = 3, 42
_PART = 1 << 16


def fingerprint(text: bytes) -> int:
    """The SimHash of the three-word phrases of a text; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1][: max(1, len(words) - _PHRASE + 1)].tolist()
    ends = ends[min(_PHRASE, len(words)) - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _PART):
        spans = zip(starts[at : at + _PART], ends[at : at + _PART])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        values = [fingerprint((t.as_py() or "").encode()) for t in piece.column("text")]
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(np.array(values, np.uint64).view(np.int64))], names=["doc_id", "bits"]
        )


def ring(free: int = (1 << BITS) - 1) -> list[int]:
    """Cut the bits set in ``free`` into the masks of the ring's segments."""
    places = [i for i in range(BITS) if free >> i & 1]
    return [sum(1 << i for i in part.tolist()) for part in np.array_split(np.array(places, dtype=object), SEGMENTS)]


def keys(free: int = (1 << BITS) - 1) -> list[tuple[int, int]]:
    """For each segment that a chain may begin with, and its third or fourth: that segment and the bits that are equal."""
    parts = ring(free)
    return [
        (i, parts[i] | parts[(i + 1) % SEGMENTS] | parts[(i + third) % SEGMENTS]) for i in range(SEGMENTS) for third in (2, 3)
    ]


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints that share a key; link each to the smallest-placed one it is connected with."""
    segments = np.array(ring(), np.uint64)
    for batch in batches:
        lists = batch.column("members")
        values = np.asarray(lists.flatten()).view(np.uint64)
        counts = np.asarray(lists.value_lengths())
        start = np.repeat(np.asarray(batch.column("start")), counts)
        later = np.repeat(np.cumsum(counts), counts) - np.arange(1, len(values) + 1)
        total, at = np.cumsum(later), 0
        while at < len(values):
            end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
            left = np.repeat(np.arange(at, end), later[at:end])
            right = ranges(np.arange(at, end) + 1, later[at:end])
            apart = np.zeros(len(left), np.int64)
            for length in range(1, SEGMENTS + 1):
                segment = segments[(start[left] + length - 1) % SEGMENTS]
                apart += np.bitwise_count((values[left] ^ values[right]) & segment)
                stay = apart * SEGMENTS <= length * LIMIT
                left, right, apart = left[stay], right[stay], apart[stay]
            near = np.bitwise_count(values[left] ^ values[right]) <= LIMIT
            nodes, places = np.unique(np.concatenate([left[near], right[near]]), return_inverse=True)
            root = nodes[_least_linked(len(nodes), *np.split(places, 2))]
            yield pa.RecordBatch.from_arrays([pa.array(values[x].view(np.int64)) for x in (nodes, root)], names=["a", "b"])
            at = end


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _keyed(rows: DataFrame) -> DataFrame:
    """One row for each fingerprint and key that it can meet others under."""
    listed = F.array(*(
        F.struct(F.lit(n).alias("mask"), F.lit(start).alias("start"), F.lit(_signed(equal)).alias("equal"))
        for n, (start, equal) in enumerate(keys())
    ))
    return rows.select("bits", F.explode(listed).alias("k")).select(
        "bits", "k.mask", "k.start", F.col("bits").bitwiseAND(F.col("k.equal")).alias("key")
    )


def _keyed_again(crowded: DataFrame) -> DataFrame:
    """Give fingerprints that share their key with too many others a second key from the bits it leaves open."""
    every = (1 << BITS) - 1
    second = [
        (n, n * 2 * SEGMENTS + m, _signed(equal | more))
        for n, (_, equal) in enumerate(keys()) for m, (_, more) in enumerate(keys(every & ~equal))
    ]
    masks = crowded.sparkSession.createDataFrame(second, "mask int, again int, equal bigint")
    return crowded.join(F.broadcast(masks), "mask").select(
        "bits", (F.lit(2 * SEGMENTS) + F.col("again")).alias("mask"), "start", F.col("bits").bitwiseAND(F.col("equal")).alias("key")
    )


def linked_fingerprints(docs: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Fingerprint documents and group those that are linked by similar fingerprints.

    Reads the columns doc_id (bigint) and text; other columns are ignored. Words are runs
    of characters other than ASCII white space, A-Z in lower case. A fingerprint bit is 1 if
    it is set in over half the hashes of the text's three-word phrases, repeats included; a
    text of fewer words is one phrase. Two fingerprints are linked if at most ``LIMIT`` bits
    differ. Returns one row per input row: doc_id, bits (the fingerprint as a signed number)
    and component_id (the smallest doc_id that links lead to, its own included).

    Texts without words, null included, have the fingerprint 0, which is linked like any
    other. Rows without a doc_id take part; their component_id is null only if no row that
    they are linked with has one. Very long texts are hashed part by part. Keys that more
    than ``bucket`` fingerprints share are split by a second key; no result depends on it.
    """
    prints = materialize(docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id bigint, bits bigint"))
    nodes = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    keyed = _keyed(nodes)
    shared = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    meeting = materialize(keyed.join(shared, ["mask", "key"]))
    members = (
        meeting.where(F.col("n") <= bucket).select("bits", "mask", "start", "key")
        .unionByName(_keyed_again(meeting.where(F.col("n") > bucket)))
        .groupBy("mask", "start", "key").agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1)
    )
    groups = connected_groups(members.select("start", "members").mapInArrow(_link, "a bigint, b bigint"))
    grouped = nodes.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn("group", F.coalesce("group", "bits"))
    least = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(least, "group").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")
