"""Token ids of many texts from an encoder that works on short strings.

Byte-level tokenizers cut a text in front of each space that follows and
precedes other characters, and encode what lies between on its own. A text is
therefore cut there first, each distinct chunk is encoded once, and the ids of a
text are gathered from its chunks by array operations. Texts in which white
space runs across a cut are encoded whole.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from starloom.llm.words import ranges

Encoded = tuple[np.ndarray, np.ndarray]
KNOWN_LIMIT = 900_000


class _Numbering(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


class TextEncoder:
    """Encodes lists of texts with ``encode``, which returns the ids of given strings and how many each has.

    ``special`` are strings that the tokenizer takes out of a text before it cuts it.
    Up to ``limit`` distinct chunks are remembered between calls.
    """

    def __init__(self, encode: Callable[[Sequence[str]], Encoded], special: Sequence[str] = (), limit: int = KNOWN_LIMIT):
        self._encode, self._special, self._limit = encode, tuple(special), limit
        self._forget()

    def _forget(self) -> None:
        self._numbers = _Numbering()
        self._ids = np.zeros(0, np.uint32)
        self._counts = np.zeros(0, np.int64)
        self._opens = np.zeros(0, bool)
        self._closes = np.zeros(0, bool)

    def _learn(self) -> None:
        """Encode the chunks that have a number but no ids yet."""
        new = list(self._numbers)[len(self._counts) :] if len(self._numbers) > len(self._counts) else []
        if not new:
            return
        bare = [key[0] if isinstance(key, tuple) else key for key in new]
        ids, counts = self._encode([key[0] if isinstance(key, tuple) else " " + key for key in new])
        self._ids = np.concatenate([self._ids, ids])
        self._counts = np.concatenate([self._counts, counts])
        opens, closes = np.zeros(len(new), bool), np.zeros(len(new), bool)
        for i, text in enumerate(bare):
            if text.split() != [text] or text.startswith(self._special):
                opens[i] = not text or text[0].isspace() or text.startswith(self._special)
                closes[i] = not text or text[-1].isspace()
        self._opens = np.concatenate([self._opens, opens])
        self._closes = np.concatenate([self._closes, closes])

    def __call__(self, texts: Sequence[str]) -> Encoded:
        """The ids of all texts one after another, and how many each text has."""
        if len(self._numbers) > self._limit:
            self._forget()
        chunks = []
        for text in texts:
            parts: list = text.split(" ")
            parts[0] = (parts[0],)
            chunks.append(np.fromiter(map(self._numbers.__getitem__, parts), np.int64, len(parts)))
        self._learn()
        starts = np.cumsum(self._counts) - self._counts
        whole = [i for i, c in enumerate(chunks) if (self._closes[c[:-1]] & self._opens[c[1:]]).any()]
        ids, counts = [], []
        for begin, end in zip([0, *(i + 1 for i in whole)], [*whole, len(texts)]):
            if end > begin:
                flat = np.concatenate(chunks[begin:end])
                ids.append(self._ids[ranges(starts[flat], self._counts[flat])])
                heads = np.cumsum([0, *(len(c) for c in chunks[begin:end])])
                sums = np.concatenate([[0], np.cumsum(self._counts[flat])])
                counts.append(np.diff(sums[heads]))
            if end < len(texts):
                one = self._encode([texts[end]])
                ids.append(one[0])
                counts.append(one[1])
        if not texts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate(ids).astype(np.uint32, copy=False), np.concatenate(counts)
