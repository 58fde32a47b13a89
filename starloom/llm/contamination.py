"""Find training documents that contain test items of a benchmark.

The items form a small inverted index with BM25 weights, scaled so that a passage
with all words of an item scores 1. Every passage of every document is a query.
The index is searched with block-max WAND: items are numbered by length and dealt
into blocks of neighbours, and each word knows its largest weight in each block.
These weights bound the best score of a passage, first over the whole index, then
block by block; most passages end there, in array operations over a whole batch.
The others walk the posting lists and skip blocks whose bounds are too low. For
each retrieved item, the overlap of question and answer with the document is then
verified by runs of words. It is judged where it is densest, so that edited and partly
quoted items are found as well.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import phrase_hashes, pieces, ranges, utf8, word_hashes

PASSAGE_WORDS, STRIDE = 96, 32
ENTRY_WORDS = PASSAGE_WORDS - STRIDE
BLOCKS, JOINED = 256, 8
K1, B = 1.2, 0.75
INDEX_BYTES = 16 << 20
_SLOTS = 1 << 20

_SIGNS = np.ones(256, bool)
_SIGNS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of letters and digits; ASCII letters count as lower case."""
    data, offsets = utf8(column)
    return word_hashes(_LOWER[data], offsets, _SIGNS)


class ItemIndex:
    """An inverted index over test items; items longer than a passage have several entries."""

    def __init__(self, item_ids: Sequence[int], questions: Sequence[str | None], answers: Sequence[str | None], run: int):
        self.item_ids = item_ids
        question, q = _words(pa.array(questions, pa.string()))
        answer, a = _words(pa.array(answers, pa.string()))
        self.parts = [(question[q[i] : q[i + 1]], answer[a[i] : a[i + 1]]) for i in range(len(item_ids))]
        self.run = run
        owners, entries = [], []
        for i, (asked, told) in enumerate(self.parts):
            words = np.concatenate([asked, told])
            # entries of long items overlap by half, so that any long quotation fills most of one
            for begin in range(0, max(len(words) - ENTRY_WORDS // 2, min(1, len(words))), ENTRY_WORDS // 2):
                begin = max(0, min(begin, len(words) - ENTRY_WORDS))
                owners.append(i)
                entries.append(words[begin : begin + ENTRY_WORDS])
        by_length = sorted(range(len(entries)), key=lambda e: len(entries[e]))
        self.owners, entries = [owners[e] for e in by_length], [entries[e] for e in by_length]
        lengths = np.array([len(e) for e in entries], float)
        entry = np.repeat(np.arange(len(entries)), lengths.astype(int))
        terms, term = np.unique(np.concatenate(entries) if entries else np.zeros(0, np.uint64), return_inverse=True)
        pairs, times = np.unique(term * max(1, len(entries)) + entry, return_counts=True)
        term, entry = np.divmod(pairs, max(1, len(entries)))
        found_in = np.bincount(term, minlength=len(terms))
        rarity = np.log(1 + (len(entries) - found_in + 0.5) / (found_in + 0.5))
        average = lengths.mean() if len(entries) else 1.0
        weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[entry] / average))
        weight /= np.bincount(entry, weight, len(entries))[entry]
        heads = np.searchsorted(term, np.arange(len(terms) + 1))
        self.terms = terms
        self.postings = [(entry[x:y].tolist(), weight[x:y].tolist()) for x, y in zip(heads[:-1], heads[1:])]
        self.span = max(1, -(-len(entries) // BLOCKS))
        self.blocks = np.zeros((len(terms), -(-len(entries) // self.span)), np.float32)
        np.maximum.at(self.blocks, (term, entry // self.span), weight.astype(np.float32) * np.float32(1.00001))
        wide = range(0, self.blocks.shape[1], JOINED)
        self.wide_blocks = np.stack([self.blocks[:, i : i + JOINED].max(axis=1) for i in wide], axis=1) if wide else self.blocks
        self.bounds = self.blocks.max(axis=1, initial=0).astype(float)
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[terms & np.uint64(_SLOTS - 1)] = True

    def lookup(self, words: np.ndarray) -> np.ndarray:
        """The number of each word's term, -1 for words that no item has."""
        out = np.full(len(words), -1)
        maybe = np.flatnonzero(self.slots[words & np.uint64(_SLOTS - 1)])
        if len(maybe) and len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, words[maybe]), len(self.terms) - 1)
            hit = self.terms[at] == words[maybe]
            out[maybe[hit]] = at[hit]
        return out

    def hopeful(self, passage: np.ndarray, term: np.ndarray, threshold: float) -> np.ndarray:
        """The passages that could reach the threshold in some block, by wide blocks and then by single ones.

        ``passage`` and ``term`` are the distinct pairs of passages and their terms, in order.
        """
        for table in (self.wide_blocks, self.blocks):
            heads = np.flatnonzero(np.diff(passage, prepend=-1))
            stays = np.zeros(len(heads), bool)
            for a in range(0, len(heads), 1000):
                b = min(a + 1000, len(heads))
                end = heads[b] if b < len(heads) else len(term)
                sums = np.add.reduceat(table[term[heads[a] : end]], heads[a:b] - heads[a], axis=0)
                stays[a:b] = sums.max(axis=1) >= threshold
            kept = np.repeat(stays, np.diff(np.append(heads, len(term))))
            passage, term = passage[kept], term[kept]
        return np.unique(passage)

    def search(self, terms: Sequence[int], threshold: float) -> dict[int, float]:
        """All entries that score ``threshold`` or more for a passage with these terms, by block-max WAND."""
        lists = [[0, t, *self.postings[t]] for t in terms]  # cursor, term, entries, weights
        out: dict[int, float] = {}
        while True:
            lists = sorted((x for x in lists if x[0] < len(x[2])), key=lambda x: x[2][x[0]])
            reach = np.cumsum([self.bounds[x[1]] for x in lists])
            pivot = int(np.searchsorted(reach, threshold))
            if pivot == len(lists):
                return out
            entry = lists[pivot][2][lists[pivot][0]]
            near = [x for x in lists if x[2][x[0]] <= entry]
            block = entry // self.span
            if self.blocks[[x[1] for x in near], block].sum() >= threshold:
                score = 0.0
                for x in near:
                    x[0] = bisect_left(x[2], entry, x[0])
                    if x[0] < len(x[2]) and x[2][x[0]] == entry:
                        score += x[3][x[0]]
                        x[0] += 1
                if score >= threshold:
                    out[entry] = score
            else:
                # nothing before the next block, or before the next list joins, can score enough
                following = [x[2][x[0]] for x in lists if x[2][x[0]] > entry]
                entry = min([(block + 1) * self.span, *following[:1]])
                for x in near:
                    x[0] = bisect_left(x[2], entry, x[0])

    def overlap(self, item: int, words: np.ndarray) -> tuple[float, float | None]:
        """How much of question and answer a document has (None: no such text).

        That is the share of words in runs that the document has too, in the ENTRY_WORDS
        neighbouring words with most of them.
        """
        out = []
        for part in self.parts[item]:
            size, width = min(self.run, len(part)), min(ENTRY_WORDS, len(part))
            if not size:
                out.append(None)
                continue
            shared = np.isin(phrase_hashes(part, size), phrase_hashes(words, size))
            sums = np.concatenate([[0], np.cumsum(np.convolve(shared, np.ones(size)) > 0.5)])
            out.append(float((sums[width:] - sums[:-width]).max() / width))
        return out[0], out[1]


def _search_texts(index: ItemIndex, texts: pa.Array, threshold: float, overlap: float) -> list[tuple]:
    """Place of the text, item_id, score, question_overlap and answer_overlap of each item found in a text."""
    words, first = _words(texts)
    terms = index.lookup(words)
    bounds = np.concatenate([[0.0], np.cumsum(np.where(terms >= 0, index.bounds[terms], 0.0))]) if len(index.terms) else np.zeros(len(words) + 1)
    passages = np.maximum(-(-(np.diff(first) - (PASSAGE_WORDS - STRIDE)) // STRIDE), np.diff(first) > 0)
    row = np.repeat(np.arange(len(texts)), passages)
    begin = first[row] + STRIDE * (np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages))
    end = np.minimum(begin + PASSAGE_WORDS, first[row + 1])
    best: dict[tuple[int, int], float] = {}
    likely = np.flatnonzero(bounds[end] - bounds[begin] >= threshold - 1e-9)
    sizes = end[likely] - begin[likely]
    inside = terms[ranges(begin[likely], sizes)]
    pairs = np.repeat(np.arange(len(likely)), sizes) * (len(index.terms) + 1) + inside
    pairs = np.sort(pairs[inside >= 0])
    passage, term = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(index.terms) + 1)
    for i in index.hopeful(passage, term, threshold):
        mine = term[np.searchsorted(passage, i) : np.searchsorted(passage, i + 1)]
        for entry, score in index.search(mine.tolist(), threshold).items():
            key = int(row[likely[i]]), index.owners[entry]
            best[key] = max(score, best.get(key, 0.0))
    out = []
    for (r, item), score in sorted(best.items()):
        asked, told = index.overlap(item, words[first[r] : first[r + 1]])
        if min(x for x in (asked, told) if x is not None) >= overlap:
            out.append((r, index.item_ids[item], score, asked, told))
    return out


def _indexes(items: DataFrame, run: int) -> Iterator[ItemIndex]:
    """Indexes of all items, INDEX_BYTES of text at a time; at least one, which may be empty."""
    items = items.select(F.col("item_id").cast("bigint"), "question", "answer")
    size = F.sum(F.coalesce(F.octet_length("question"), F.lit(0)) + F.coalesce(F.octet_length("answer"), F.lit(0)))
    parts = -(-int(items.agg(size).first()[0] or 0) // INDEX_BYTES) or 1
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("question", "answer"), F.lit(parts)) == part) if parts > 1 else items
        rows = mine.orderBy("item_id", "question", "answer").collect()
        yield ItemIndex([r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows], run)


def contaminated_documents(
    docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.6, run: int = 3
) -> DataFrame:
    """Pairs of documents and the test items that they contain.

    ``docs`` has doc_id and text, ``items`` item_id, question and answer (null if an
    item is one text). A pair is returned if a passage of the document scores
    ``threshold`` or more for the item and at least the share ``overlap`` of the words of
    the question, and of the answer, are in runs of ``run`` words that occur in the
    document; of longer texts, the ENTRY_WORDS words with the largest share count. Returns
    doc_id, item_id, score, question_overlap and answer_overlap.

    Words are compared without case (of ASCII letters) and punctuation; a text with
    fewer than ``run`` words is one run. Items and documents without words match nothing.
    Repeated rows give repeated pairs; other columns are ignored. Items are indexed
    INDEX_BYTES of text at a time, which bounds what the driver gathers and tasks receive.
    """

    def search(index: ItemIndex):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches):
                hits = _search_texts(index, piece.column("text"), threshold, overlap)
                rows, ids, scores, asked, told = zip(*hits) if hits else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()),
                        pa.array(scores, pa.float64()), pa.array(asked, pa.float64()), pa.array(told, pa.float64()),
                    ],
                    names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                )

        return found

    columns = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
    return reduce(DataFrame.unionByName, [docs.select("doc_id", "text").mapInArrow(search(i), columns) for i in _indexes(items, run)])


def without_test_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.6, run: int = 3
) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text contains none of the test items.

    The texts are judged as in :func:`contaminated_documents`, row by row: rows without a
    doc_id and repeated rows included. Null and empty texts stay.
    """

    def clean(index: ItemIndex):
        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches):
                stays = np.ones(len(piece), bool)
                stays[[found[0] for found in _search_texts(index, piece.column("text"), threshold, overlap)]] = False
                yield piece.filter(pa.array(stays))

        return kept

    for index in _indexes(items, run):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
