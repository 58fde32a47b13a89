"""Fingerprints and their links against a comparison of all pairs, on rows made up for the tests."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm.fingerprints import BITS, LIMIT, fingerprint, keys, linked_fingerprints

COLUMNS = "doc_id long, text string, bits string, key int, first int"


def words(n, seed, size=400):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, size, n))


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in phrases]
    return sum(1 << b for b in range(BITS) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values):
    found = {i: i for i in values}
    near = [(a, b) for a, b in combinations(values, 2) if (values[a] ^ values[b]).bit_count() <= LIMIT]
    for _ in values:
        for a, b in near:
            found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize("bucket", [1, 2048])
def test_links_match_all_pairs(spark, bucket):
    base = words(400, 1).split()
    rows = [(i, " ".join(base[: 40 * i] + ["New"] + base[40 * i + 1 :])) for i in range(10)]
    rows += [(i, words(3 + i % 4, i, 12)) for i in range(20, 120)] + [(200, words(20000, 2)), (201, "x" * 100_000)]
    rows += [(300, None), (301, ""), (302, " \n\t"), (303, "É two"), (304, "One"), (305, "one"), (306, "a \x1c b\x85 c d")]
    values = {i: plain_fingerprint(t) for i, t in rows}
    docs = spark.createDataFrame([(*r, "b", 1, 2) for r in rows], COLUMNS)
    got = {r.doc_id: (r.bits % (1 << BITS), r.component_id) for r in linked_fingerprints(docs, bucket).collect()}
    assert got == {i: (values[i], least) for i, least in components(values).items()}


def test_crowded_keys_lose_no_link(spark):
    rng = np.random.default_rng(3)
    values = np.unique(np.bitwise_xor.accumulate(np.uint64(1) << rng.integers(0, 12, 60).astype(np.uint64)))
    for a, b in combinations(values.tolist(), 2):
        if (a ^ b).bit_count() <= LIMIT:
            assert any(not (a ^ b) & equal for _, equal in keys())
            assert all(any(not (a ^ b) & more for _, more in keys(((1 << BITS) - 1) & ~equal)) for _, equal in keys())


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, words(50, 5))], "doc_id long, text string")
    got = linked_fingerprints(docs).select("doc_id", "component_id").collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert linked_fingerprints(docs.where(F.lit(False))).collect() == []
    assert fingerprint(b"") == 0
