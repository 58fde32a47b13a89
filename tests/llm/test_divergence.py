"""Source comparison against exact whole-number arithmetic in plain Python, on rows made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import divergence
from starloom.llm.divergence import audit_sources

COLUMNS = "text string, lang string, source string, term string, place int, doc_id long"


def plain_audit(rows, least, top):
    uses, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        found = re.findall(r"[a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        uses[lang, source].update(found)
        docs[lang].update(set(found))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def chances(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        whole = chances(sum((uses[lang, s] for s in names), Counter()))
        each = {s: chances(uses[lang, s]) for s in names}
        for s in names:
            pairs = {o: sum(abs(each[s][t] - each[o][t]) for t in kept) for o in names - {s}}
            terms = {t: each[s][t] - whole[t] for t in kept if uses[lang, s][t] and each[s][t] > whole[t]}
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                order = sorted(values, key=lambda k: (-values[k], k.encode()))[:most]
                out |= {(lang, s, part, item, values[item], n + 1) for n, item in enumerate(order)}
    return out


@pytest.mark.parametrize("sources_in_block, terms_in_block", [(2, 16), (32, 4096)])
def test_cells_add_up(spark, monkeypatch, sources_in_block, terms_in_block):
    monkeypatch.setattr(divergence, "SOURCES_IN_BLOCK", sources_in_block)
    monkeypatch.setattr(divergence, "TERMS_IN_BLOCK", terms_in_block)
    rng = np.random.default_rng(1)
    terms = np.array([*(a + b for a in "abcdefgh" for b in "xyz"), "Été", "漢字", "UPPER"])
    rows = [(" ".join(rng.choice(terms[s : s + 15], 30)) + " 12-3!", lang, f"s{s}") for s in range(7) for lang in ("en", "fr") for _ in range(8)]
    rows += [(None, None, None), ("", "en", ""), ("rare words", "en", "s1"), ("only", "xx", "one"), ("a " * 400_000 + "z" * 50, "en", "s2")]
    rows += [rows[0]] * 3 + [("nothing kept", "yy", s) for s in "ab"]
    docs = spark.createDataFrame([(*r, "t", 1, 2) for r in rows], COLUMNS)
    got = audit_sources(docs, least_docs=5, top=4).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_audit(rows, 5, 4)


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], COLUMNS)).collect() == []
