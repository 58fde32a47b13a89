"""How much the sources of a corpus differ in what they write, language by language.

Every source of a language becomes a distribution over the language's common terms. All
pairs of sources are compared, and each source with its language as a whole.

The comparison of pairs is a cube: source by source by term. It is cut into cells of a
block of sources, another such block and a block of terms; the probabilities are
replicated to the cells that need them, each task sums the differences of one cell, and
the cells are added up along the term axis. No task holds all terms of a source, or all
sources of a term. Probabilities are whole billionths, so all sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.words import pieces
from starloom.session import materialize

SOURCES_IN_BLOCK, TERMS_IN_BLOCK = 32, 4096
SMOOTHING = 5
_HELD_TERMS = 1 << 18
_PART_BYTES = 1 << 20
_LETTERS = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_COUNTS = "lang string, source string, term string, uses bigint, docs bigint"


def _parts(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded part of it at a time."""
    text = text.translate(_LETTERS)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + _PART_BYTES) if len(text) - at > _PART_BYTES else -1
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses and documents of each term by language and source, added up over many texts before they are sent on.

    Each language and source also gives one row without a term.
    """
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in counts.items():
            terms = [None, *(t.decode() for t in uses)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.string()),
                    pa.array([0, *uses.values()], pa.int64()), pa.array([0, *(docs[t] for t in uses)], pa.int64()),
                ],
                names=["lang", "source", "term", "uses", "docs"],
            )
        counts.clear()

    for piece in pieces(batches):
        for lang, source, text in zip(*(piece.column(c) for c in ("lang", "source", "text"))):
            uses, docs = counts.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            seen = set()
            for terms in _parts((text.as_py() or "").encode()):
                uses.update(terms)
                seen.update(terms)
            docs.update(seen)
        if sum(len(uses) for uses, _ in counts.values()) > _HELD_TERMS:
            yield from rows()
    yield from rows()


def _probability(uses: Column, total: Column, terms: Column) -> Column:
    """A smoothed share of all uses in whole billionths, rounded down, plus one."""
    part = (uses.cast("decimal(18,0)") + F.lit(SMOOTHING)) * F.lit(1_000_000_000)
    return F.call_function("div", part, total.cast("decimal(18,0)") + terms * F.lit(SMOOTHING)) + 1


def _compare(key: tuple, cell: pa.Table) -> pa.Table:
    """Sum the differences between the sources of two blocks over one block of terms.

    A row without a term brings a source's name, the probability of terms that it doesn't
    use and the number of terms in the block.
    """
    low, high = key[1].as_py(), key[2].as_py()
    plain = np.asarray(cell.column("term").is_null())
    place, p = np.asarray(cell.column("place")), np.asarray(cell.column("p"))
    sources = cell.filter(pa.array(plain)).sort_by("place")
    places, rest = np.asarray(sources.column("place")), np.asarray(sources.column("p"))
    codes = cell.column("term").filter(pa.array(~plain)).combine_chunks().dictionary_encode()
    table = np.repeat(rest[:, None], len(codes.dictionary), axis=1)
    table[np.searchsorted(places, place[~plain]), np.asarray(codes.indices)] = p[~plain]
    unseen = sources.column("terms")[0].as_py() - len(codes.dictionary)
    middle = int((np.asarray(sources.column("block")) == low).sum())
    left, right, sums = [], [], []
    for a in range(middle):
        b = np.arange(a + 1 if low == high else middle, len(places))
        left.append(np.full(len(b), a))
        right.append(b)
        sums.append(np.abs(table[b] - table[a]).sum(axis=1) + unseen * np.abs(rest[b] - rest[a]))
    left, right, sums = (np.concatenate(x).astype(np.int64) for x in (left, right, sums))
    names = sources.column("source").combine_chunks()
    return pa.table({
        "lang": pa.array([key[0].as_py()] * len(left), pa.string()), "a": names.take(left), "b": names.take(right), "value": sums
    })


def _pairs(sources: DataFrame, used: DataFrame, blocks: DataFrame) -> DataFrame:
    """The difference between every two sources of a language."""
    columns = ["lang", "block", "place", "source", "term", "term_block", "p", "terms", "blocks"]
    names = sources.join(blocks, "lang", "left").fillna(0, ["term_block", "terms"]).select(
        *(F.lit(None).cast("string").alias(c) if c == "term" else F.col("rest").alias("p") if c == "p" else c for c in columns)
    )
    slices = used.withColumn("terms", F.lit(None).cast("bigint")).withColumn("source", F.lit(None).cast("string")).select(columns)
    cells = (
        names.unionByName(slices).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )
    parts = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(_compare, "lang string, a string, b string, value bigint")
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    return (
        parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
        .select("lang", F.explode(both).alias("pair"), "value").select("lang", "pair.*", "value")
    )


def audit_sources(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the vocabulary of each source with the language's other sources and with the language as a whole.

    Reads the columns text, lang and source; other columns are ignored. Terms are runs of
    ASCII letters and characters beyond ASCII, A-Z in lower case; each language keeps those
    that at least ``least_docs`` of its documents have. A probability is a term's smoothed
    share of all uses of kept terms, in billionths. Returns lang, source, part, item, value
    and rank (by value, largest first, then by item):

    * part ``pair``: one row for every other source of the language; value is the sum over all
      kept terms of the difference between the two probabilities;
    * part ``term``: the ``top`` terms that the source uses more than the language does, with
      that difference.

    A null text, language or source counts as an empty one. A source without kept terms is
    compared all the same; a language without kept terms gives pairs of value 0, one with a
    single source gives none. Repeated rows count as documents of their own, texts are read
    whole whatever their length, and without documents the result is empty.
    """
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = materialize(
        read.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    )
    kept = materialize(
        counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("all_uses"))
        .where(F.col("docs") >= least_docs).drop("docs")
    )
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("all_uses").alias("all_total"))
    kept = kept.join(langs, "lang").withColumn(
        "term_block", F.pmod(F.xxhash64("term"), F.ceil(F.col("kept") / TERMS_IN_BLOCK)).cast("int")
    )
    used = materialize(counts.drop("docs").join(kept, ["lang", "term"]))
    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    by_name = Window.partitionBy("lang").orderBy("source")
    sources = materialize(
        counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["total", "kept"])
        .select(
            "lang", "source", "total", (F.row_number().over(by_name) - 1).alias("place"),
            F.ceil(F.count(F.lit(1)).over(Window.partitionBy("lang")) / SOURCES_IN_BLOCK).cast("int").alias("blocks"),
            F.when(F.col("kept") > 0, _probability(F.lit(0), F.col("total"), F.col("kept"))).otherwise(0).alias("rest"),
        )
        .withColumn("block", F.floor(F.col("place") / SOURCES_IN_BLOCK).cast("int"))
    )
    used = used.join(sources, ["lang", "source"]).withColumn("p", _probability(F.col("uses"), F.col("total"), F.col("kept")))
    pairs = _pairs(sources, used, kept.groupBy("lang", "term_block").agg(F.count(F.lit(1)).alias("terms")))
    more = F.col("p") - _probability(F.col("all_uses"), F.col("all_total"), F.col("kept"))
    terms = used.select("lang", "source", F.col("term").alias("item"), more.alias("value")).where("value > 0")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(ranked)).select(columns)
        .unionByName(
            terms.withColumn("part", F.lit("term")).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top).select(columns)
        )
    )
