"""Token ids in binary files that give single documents back quickly.

A file holds one zstandard frame per document, all compressed with one shared
dictionary, and ends with an index:

====================  =====================================================
``frames``            the ids of each document as little-endian unsigned
                      integers of ``width`` bytes, compressed on their own
``doc_ids``           one signed 64-bit integer per document
``ends``              where each frame ends, unsigned 64-bit
``counts``            ids of each document, unsigned 64-bit
trailer               number of documents (unsigned 64-bit), width (unsigned
                      32-bit), hash of the dictionary (8 bytes), ``TOKF``
====================  =====================================================

Documents lie in ascending doc_id order within a file and across the files of a
table. The dictionary, trained on the ids of a bounded sample, lies beside the
files. The table's manifest names the files of successful tasks, so files that a
lost or repeated task left behind are never read.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.samples import sample_ids
from starloom.llm.token_lists import Encoded, TextEncoder
from starloom.llm.words import pieces, ranges
from starloom.session import materialize

DICTIONARY = "dictionary.zstd"
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCS, SAMPLE_IDS = 1000, 4096
_TRAILER = "<QI8s4s"
_NO_ID = -(1 << 63)
_JOINED = 100


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _hash(dictionary: bytes) -> bytes:
    return hashlib.sha256(dictionary).digest()[:8]


def _compression(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> TextEncoder:
    """Encode with the tokenizers library, every distinct chunk of text once.

    Chunks without white space are encoded a hundred at a time, with line breaks
    between them, which such tokenizers keep as tokens of their own. A Python worker
    keeps its encoder, and so the chunks it knows, from task to task.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the other cores run other tasks
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    (line_break,) = tokenizer.encode("\n", add_special_tokens=False).ids

    def plain(texts: Sequence[str]) -> Iterator[np.ndarray]:
        for a in range(0, len(texts), _JOINED):
            for found in tokenizer.encode_batch_fast(texts[a : a + _JOINED], add_special_tokens=False):
                yield np.array(found.ids, np.uint32)

    def encode(texts: Sequence[str]) -> Encoded:
        single = np.fromiter((t[:1] == " " and t.split() == [t[1:]] for t in texts), bool, len(texts))
        joined = [t for t, one in zip(texts, single) if one]
        groups = ["\n".join([*joined[a : a + _JOINED], ""]) for a in range(0, len(joined), _JOINED)]
        ids = np.concatenate([np.zeros(0, np.uint32), *plain(groups)])
        breaks = ids == line_break
        counts = np.zeros(len(texts), np.int64)
        counts[single] = np.diff(np.flatnonzero(breaks), prepend=-1) - 1
        rest = list(plain([t for t, one in zip(texts, single) if not one]))
        counts[~single] = [len(r) for r in rest]
        ids = np.concatenate([ids[~breaks], *rest])
        starts = np.zeros(len(texts), np.int64)
        order = np.concatenate([np.flatnonzero(single), np.flatnonzero(~single)])
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return ids[ranges(starts, counts)], counts

    return TextEncoder(encode, [t.content for t in tokenizer.get_added_tokens_decoder().values()])


def _train(docs: DataFrame, definition: str, width: int) -> bytes:
    """A dictionary from the first ids of SAMPLE_DOCS documents; empty if they are too few to learn from."""
    sample = sample_ids(docs.select("doc_id"), "doc_id", SAMPLE_DOCS)
    opening = F.substring("text", 1, 4 * SAMPLE_IDS).alias("text")
    texts = sorted(r[0] for r in docs.join(F.broadcast(sample), "doc_id").where(F.length("text") > 0).select(opening).collect())
    ids, counts = library_encoder(definition)(texts)
    ends = np.cumsum(counts)
    samples = [ids[e - n : e][:SAMPLE_IDS].astype(f"<u{width}").tobytes() for e, n in zip(ends, counts)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) > 7 else b""
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int | None = None) -> DataFrame:
    """Encode the column text and write the ids in ascending doc_id order to a new folder ``path``.

    ``definition`` is the content of a tokenizer file, ``end_id`` is appended to every
    document. Null and empty texts have no other ids; rows without a doc_id come first.
    Returns the manifest: one row per file with its number in the table's order, path,
    documents and ids. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    width = 2 if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else 4
    dictionary = _train(docs, definition, width)
    store, folder = _store(path)
    store.create_dir(folder, recursive=True)
    with store.open_output_stream(f"{folder}/{DICTIONARY}") as out:
        out.write(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(definition)
        compress = zstandard.ZstdCompressor(level=1, **_compression(dictionary)).compress
        closing = np.array([] if end_id is None else [end_id], f"<u{width}").tobytes()
        number = TaskContext.get().partitionId()
        name = f"part-{number:06d}-{uuid.uuid4().hex[:12]}.tok"
        store, folder = _store(path)
        doc_ids, sizes, counts = [], [], []
        with store.open_output_stream(f"{folder}/{name}") as out:
            for piece in pieces(batches):
                ids, each = encode([t or "" for t in piece.column("text").to_pylist()])
                packed, ends = ids.astype(f"<u{width}").tobytes(), np.cumsum(each) * width
                for end, n in zip(ends, each):
                    sizes.append(out.write(compress(packed[end - n * width : end] + closing)))
                doc_ids += [_NO_ID if i is None else i for i in piece.column("doc_id").to_pylist()]
                counts += [int(n) + (end_id is not None) for n in each]
            for values, kind in ((doc_ids, "<i8"), (np.cumsum(sizes), "<u8"), (counts, "<u8")):
                out.write(np.array(values, kind).tobytes())
            out.write(struct.pack(_TRAILER, len(doc_ids), width, _hash(dictionary), b"TOKF"))
        yield pa.RecordBatch.from_pydict(
            {"number": [number], "file": [f"{path}/{name}"], "n_docs": [len(doc_ids)], "n_tokens": [sum(counts)]}
        )

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(run, "number bigint, file string, n_docs bigint, n_tokens bigint"))


class TokenFile:
    """One token file: its index, and the ids of any of its documents."""

    def __init__(self, path: str):
        store, name = _store(path)
        self._file = store.open_input_file(name)
        trailer = struct.calcsize(_TRAILER)
        end = self._file.size() - trailer
        total, self.width, known, kind = struct.unpack(_TRAILER, self._file.read_at(trailer, end))
        if kind != b"TOKF":
            raise ValueError(f"{path} is no token file")
        index = self._file.read_at(24 * total, end - 24 * total)
        self.doc_ids = np.frombuffer(index, "<i8", total)
        self.ends, self.counts = np.frombuffer(index, "<u8", 2 * total, 8 * total).astype(np.int64).reshape(2, total)
        with store.open_input_file(f"{name.rpartition('/')[0]}/{DICTIONARY}") as beside:
            dictionary = beside.read()
        if _hash(dictionary) != known:
            raise ValueError(f"{path} was written with another dictionary")
        self._decompress = zstandard.ZstdDecompressor(**_compression(dictionary)).decompress

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document at ``place`` in the file; reads that document only."""
        begin = int(self.ends[place - 1]) if place else 0
        frame = self._file.read_at(int(self.ends[place]) - begin, begin)
        return np.frombuffer(self._decompress(frame), f"<u{self.width}")

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document by its doc_id, None if the file doesn't have it."""
        place = int(np.searchsorted(self.doc_ids, doc_id))
        return self.ids(place) if place < len(self.doc_ids) and self.doc_ids[place] == doc_id else None


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read all documents of a manifest's files.

    Returns doc_id, ``start`` (the number of ids of all documents before it) and
    ``token_ids`` (little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(path)
                starts = start + np.cumsum(file.counts) - file.counts
                for a in range(0, len(starts), 500):
                    b = min(a + 500, len(starts))
                    ids = [file.ids(i).astype("<u4").tobytes() for i in range(a, b)]
                    doc_ids = pa.array(file.doc_ids[a:b], mask=file.doc_ids[a:b] == _NO_ID)
                    yield pa.RecordBatch.from_arrays([doc_ids, pa.array(starts[a:b]), pa.array(ids, pa.binary())], names=["doc_id", "start", "token_ids"])

    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.where("n_docs > 0").select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return files.repartition(max(1, manifest.count())).mapInArrow(run, "doc_id bigint, start bigint, token_ids binary")
