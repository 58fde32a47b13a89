"""Hash trees and proofs against trees built in plain Python, on rows made up for the tests."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starloom.llm import manifest
from starloom.llm.manifest import folded, missing_nodes, prove_rows, row_digest

COLUMNS = "doc_id long, lang string, text string, tree string, place int, proof string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def root_of(leaves):
    while len(leaves) > 1:
        leaves = [digest("".join(leaves[i : i + 8])) for i in range(0, len(leaves), 8)]
    return leaves[0]


def rows_of(spark, rows):
    read = spark.createDataFrame([(i, lang, text, "t", 1, "p") for i, lang, text in rows], COLUMNS)
    return read.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text")))


@pytest.mark.parametrize("block", [8, 4096])
def test_every_row_leads_to_the_root(spark, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block)
    rows = [(i, "en", f"text {i}") for i in range(150)] + [(200 + i, None, None) for i in range(9)] + [(300, "", ""), (301, "é", "x" * 100_000)]
    rows += [(400, "de", "same"), (400, "de", "same"), (None, "de", "no id"), (None, "de", None)]
    trees = defaultdict(list)
    for i, lang, text in rows:
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))
        trees[lang].append((-1 if i is None else i, leaf))
    roots = {lang: root_of([leaf for _, leaf in sorted(leaves)]) for lang, leaves in trees.items()}
    root = root_of([roots[lang] for lang in (None, "", "de", "en", "é")])
    proved = prove_rows(rows_of(spark, rows)).withColumn("again", folded(F.col("leaf"), F.col("proof")))
    got = proved.withColumn("other", folded(F.sha2(F.lit("another row"), 256), F.col("proof"))).collect()
    assert len(got) == len(rows) and {(r.root, r.again) for r in got} == {(root, root)} and root not in {r.other for r in got}
    assert {r.lang: r.subroot for r in got} == roots and {(r.tree, r.place) for r in got} == {("t", 1)}


def test_one_row_and_no_rows(spark):
    (only,) = prove_rows(rows_of(spark, [(1, "en", "alone")])).collect()
    assert only.leaf == only.subroot == only.root and only.proof == []
    assert prove_rows(rows_of(spark, [])).collect() == []


def test_common_nodes_are_fetched_once():
    assert missing_nodes(range(64), 64) == []
    assert sorted(missing_nodes([0, 1, 2, 3, 4, 5, 6], 20)) == [(0, 7), (1, 1), (1, 2)]
    assert missing_nodes([8], 9) == [(1, 0)]
