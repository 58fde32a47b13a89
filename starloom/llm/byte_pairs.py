"""Byte-level BPE in arrays: encode texts to token ids and decode them again.

The symbols of many words lie in one flat array. A round looks up all
neighbouring pairs by binary search over the sorted keys of the merge table,
finds the lowest rank in each word, and merges every occurrence of that pair;
words without a known pair leave. The number of rounds depends on the longest
word, not on the number of words. In very long words a round touches only the
pairs of lowest rank and their neighbours, so that time grows with the length.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starloom.llm.token_lists import Encoded, TextEncoder
from starloom.llm.words import pieces, ranges

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level tokenizers cut a text into the words that they merge within.
_CUT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_NONE = np.int64(1 << 40)
_WORDS_AT_ONCE = 200_000
_LONG_WORD = 2_000


def _every_second(places: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    """The pairs that merge: of those that overlap, as in a run of one letter, every second one.

    ``overlap`` says for each pair but the last whether it shares a symbol with the next one.
    """
    run = np.flatnonzero(np.append(True, ~overlap)[: len(places)])
    inside = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
    return places[inside % 2 == 0]


def _byte_letters() -> list[str]:
    """The letter that stands for each byte value in a vocabulary: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class BytePairs:
    """A byte-level BPE vocabulary, read from the text of a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", []) if t["special"]}
        letters = _byte_letters()
        self._of_byte = np.array([vocabulary[c] for c in letters], np.int64)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        byte_of = {c: b for b, c in enumerate(letters)}
        spelled = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        table = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self._bytes = np.frombuffer(b"".join(table), np.uint8)
        self._lengths = np.array([len(t) for t in table], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._taken_out = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs of symbols, ``_NONE`` for those that never merge."""
        keys = left << 32 | right
        found = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[found] == keys, self._ranks[found], _NONE)

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Merge the bytes of one long word: pairs wait by rank, and a merge renews only the pairs next to it."""
        symbols = self._of_byte[np.frombuffer(word, np.uint8)]
        count = len(symbols)
        after, before = np.arange(1, count + 1), np.arange(-1, count)
        rank, stays = np.full(count, _NONE), np.ones(count, bool)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []
        changed = np.arange(count)
        while True:
            rank[changed] = _NONE
            changed = changed[after[changed] < count]
            now = self._rank(symbols[changed], symbols[after[changed]])
            rank[changed] = now
            order = np.argsort(now, kind="stable")[: int((now < _NONE).sum())]
            changed, now = changed[order], now[order]
            bounds = np.flatnonzero(np.diff(now, prepend=-1, append=-1)).tolist()
            for begin, end in zip(bounds, bounds[1:]):
                lowest = int(now[begin])
                if lowest not in waiting:
                    heappush(ranks, lowest)
                waiting.setdefault(lowest, []).append(changed[begin:end])
            if not ranks:
                return symbols[stays]
            lowest = heappop(ranks)
            left = np.unique(np.concatenate(waiting.pop(lowest)))
            left = left[rank[left] == lowest]
            left = _every_second(left, after[left[:-1]] == left[1:])
            right = after[left]
            symbols[left] = self._merged[lowest]
            rank[right], stays[right] = _NONE, False
            after[left] = after[right]
            before[after[right]] = left
            changed = np.concatenate([before[left], left])
            changed = np.unique(changed[changed >= 0])

    def _merge(self, words: list[bytes]) -> Encoded:
        """Merge the bytes of each word to tokens."""
        counts = np.array([len(w) for w in words], np.int64)
        symbols = self._of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), counts)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            rank = np.append(np.where(owner[:-1] == owner[1:], self._rank(symbols[:-1], symbols[1:]), _NONE), _NONE)
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(heads, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(rank, heads), sizes)
            merge = np.flatnonzero((rank == lowest) & (lowest < _NONE))
            merge = _every_second(merge, np.diff(merge) == 1)
            stays = np.ones(len(symbols), bool)
            stays[merge + 1] = False
            symbols[merge] = self._merged[lowest[merge]]
            final = lowest == _NONE
            done.append((owner[final], symbols[final]))
            stays &= ~final
            symbols, owner = symbols[stays], owner[stays]
        if not done:
            return np.zeros(0, np.uint32), np.zeros(len(words), np.int64)
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return symbols[order].astype(np.uint32), np.bincount(owner, minlength=len(words))

    def encode(self, texts: Sequence[str]) -> Encoded:
        """The ids of all texts one after another, and how many each text has."""
        numbers: dict[bytes | int, int] = {}
        used, sizes = [], []
        for text in texts:
            before = len(used)
            for i, part in enumerate(self._taken_out.split(text) if self._taken_out else [text]):
                if i % 2:
                    used.append(numbers.setdefault(self.special[part], len(numbers)))
                else:
                    used += [numbers.setdefault(w.encode(), len(numbers)) for w in _CUT.findall(part)]
            sizes.append(len(used) - before)
        distinct = list(numbers)
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for begin in range(0, len(distinct), _WORDS_AT_ONCE):
            part = distinct[begin : begin + _WORDS_AT_ONCE]
            apart = {
                i: np.array([w]) if isinstance(w, int) else self._merge_long(w)
                for i, w in enumerate(part) if isinstance(w, int) or len(w) > _LONG_WORD
            }
            got, each = self._merge([b"" if i in apart else w for i, w in enumerate(part)])
            if apart:
                at, sizes_apart = list(apart), [len(ids) for ids in apart.values()]
                got = np.insert(got, np.repeat((np.cumsum(each) - each)[at], sizes_apart), np.concatenate(list(apart.values())))
                each[at] = sizes_apart
            ids.append(got)
            counts.append(each)
        ids, counts = np.concatenate(ids), np.concatenate(counts)
        used = np.array(used, np.int64)
        heads = np.cumsum([0, *sizes])
        sums = np.concatenate([[0], np.cumsum(counts[used])])
        return ids[ranges((np.cumsum(counts) - counts)[used], counts[used])], np.diff(sums[heads])

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return self._bytes[ranges(self._starts[ids], self._lengths[ids])].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of a vocabulary; a Python worker keeps it, and the chunks it knows, from task to task."""
    pairs = BytePairs(definition)
    return TextEncoder(pairs.encode, list(pairs.special), limit=500_000)


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """Encode the column text with the tokenizer file whose content is ``definition``.

    Returns doc_id and ``token_ids``, the ids as little-endian unsigned 32-bit integers,
    one row per input row. Special tokens written out in a text become their ids, none
    are added. Null and empty texts have no ids. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition)
        for piece in pieces(batches):
            ids, counts = encode([t or "" for t in piece.column("text").to_pylist()])
            packed = ids.astype("<u4").tobytes()
            ends = np.cumsum(counts) * 4
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array([packed[e - 4 * n : e] for e, n in zip(ends, counts)], pa.binary())],
                names=["doc_id", "token_ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, token_ids binary")


def decode_texts(encoded: DataFrame, definition: str) -> DataFrame:
    """Add the column text, decoded from ``token_ids`` (null: empty), to the columns doc_id and token_ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(definition)
        for piece in pieces(batches, "token_ids"):
            texts = [pairs.decode(np.frombuffer(t or b"", "<u4")) for t in piece.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(texts, pa.string())], names=["doc_id", "token_ids", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id bigint, token_ids binary, text string")
