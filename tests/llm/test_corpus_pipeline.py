"""Every stage of the corpus pipeline on small rows made up for the tests."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm.queries import table

# extra columns whose names the operators use themselves
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, number int, document string, id int, class_id int"


def prose(seed, n=120):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 5000, n)).capitalize() + "."


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), 1, "d", 2, 3) for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A folder with documents, labels and a benchmark of one item."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [(i, prose(i)) for i in range(40)]
    bad = [(100 + i, prose(i).upper().replace(" ", "!! ")) for i in range(40)]
    documents(spark, good + bad + [(200, good[7][1] + " and more"), (201, prose(300) + " " + prose(999, 40)), (202, None)]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i, _ in good + bad], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(999, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def stage(spark, name, docs, root):
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, root)
    assert name == "tokens" or out.schema.simpleString() == docs.schema.simpleString()
    return out.collect()


def test_quality_stage_drops_texts_like_the_bad_ones(spark, root):
    kept = stage(spark, "quality", table(spark, root, "documents"), root)
    assert {r.doc_id for r in kept} == {*range(40), 200, 201}


def test_one_of_each_group_stays(spark, root):
    a, b = prose(1), prose(2)
    rows = [(5, a), (3, a + " tail"), (3, a), (7, b), (7, b), (None, a), (None, prose(3)), (None, prose(3)), (8, None), (8, None), (9, ""), (10, "x " * 50000)]
    kept = stage(spark, "near_duplicates", documents(spark, rows), root)
    assert sorted(str(r.doc_id) for r in kept) == sorted(["3", "7", "None", "8", "8", "9", "10"])


def test_leaks_go_with_or_without_a_doc_id(spark, root):
    leak = prose(5) + " " + prose(999, 40)
    rows = [(1, leak), (1, leak), (None, leak), (2, prose(6)), (2, prose(6)), (None, None), (3, ""), (4, prose(7, 30000) + " " + leak)]
    kept = stage(spark, "benchmark_leaks", documents(spark, rows), root)
    assert sorted(str(r.doc_id) for r in kept) == ["2", "2", "3", "None"]


def test_personal_data_stage_redacts_and_counts_anew(spark, root):
    # addresses made up for the test
    rows = [(1, "mail a.b@c.example.org now"), (1, "mail a.b@c.example.org now"), (None, "10.0.0.1"), (2, None), (3, ""), (4, "word " * 40000 + "d@e.example.org")]
    kept = stage(spark, "personal_data", documents(spark, rows), root)
    texts = [(r.doc_id, r.text if r.doc_id != 4 else r.text[-12:]) for r in kept]
    assert sorted(texts, key=str) == sorted([(1, "mail <email> now")] * 2 + [(None, "<ip>"), (2, None), (3, ""), (4, "word <email>")], key=str)
    assert all(r.n_chars == len(r.text) for r in kept if r.text is not None)


def test_token_stage_encodes_every_row(spark, root):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(1, prose(1)), (1, prose(1)), (None, "né\n"), (2, None), (3, ""), (4, "ab " * 50000)]
    got = sorted(((str(r.doc_id), r.n_tokens, np.frombuffer(r.token_ids, "<u4").tolist()) for r in stage(spark, "tokens", documents(spark, rows), root)), key=str)
    ids = [(str(i), library.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    assert got == sorted(((i, len(x), x) for i, x in ids), key=str)


def test_stages_take_empty_tables(spark, root):
    docs = documents(spark, [])
    for name, _ in corpus_pipeline.STAGES:
        assert stage(spark, name, docs, root) == []


def test_all_stages_in_turn(spark, root):
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == set(range(40))
