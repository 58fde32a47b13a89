"""Every operator against a plain version on small rows made up for the tests, odd ones included."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm import near_duplicates
from starloom.llm.byte_pairs import BytePairs, decode_texts, encode_texts
from starloom.llm.chat import conversation_digests, escape, fold_events, render_conversations, read_turns, unescape
from starloom.llm.contamination import contaminated_documents
from starloom.llm.near_duplicates import similar_documents
from starloom.llm.page_text import extract_pages
from starloom.llm.personal_data import candidates, find_personal_data, fit_secrets, redact_texts
from starloom.llm.quality_rules import COMMON_WORDS, REFERENCES, judge_quality
from starloom.llm.quality_votes import fit_quality, keep_good_texts, score_quality
from starloom.llm.queries import tokenizer_definition
from starloom.llm.repeated_passages import remove_repeated_passages
from starloom.llm.token_files import TokenFile, read_token_files, write_token_files
from starloom.session import scratch_path
from pyspark.sql import functions as F

# extra columns whose names the operators use themselves
COLUMNS = "doc_id long, text string, lang string, id string, words int, markers string, block int"


def words(n, seed, size=400):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, size, n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "x", 1, "m", 2) for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def odd_rows():
    base = words(300, 1)
    return [
        (1, base), (2, base), (3, base + " tail"), (4, words(80, 2) + " " + base[:900] + "\n" + words(60, 3)), (5, None), (6, ""),
        (7, " \n\t "), (8, "one two"), (9, "one two"), (None, base), (None, "alone"), (11, words(20000, 4)), (12, "a " * 300),
        (8, "one two"), (13, "x" * 50000),
    ]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_match_a_plain_search(spark, odd_rows):
    got = remove_repeated_passages(documents(spark, odd_rows)).collect()
    last = 1 << 62
    first = {}
    for i, text in odd_rows:
        w = split(text)
        for k in range(len(w) - 49):
            key = tuple(w[k : k + 50])
            first[key] = min(first.get(key, last), last if i is None else i)
    want = Counter()
    for i, text in odd_rows:
        w = split(text)
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < (last if i is None else i) for j in range(k, k + 50)}
        want[i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)] += 1
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == want
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@pytest.mark.parametrize("block", [2, 1500])
def test_similar_documents_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", block)
    base = words(300, 5).split()
    rows = [(i, " ".join(base[:30 * i] + ["new"] * (i % 3) + base[30 * i + i % 4:])) for i in range(10)]
    rows += [(20, words(100, 6)), (21, None), (22, ""), (23, "a b"), (24, "a b"), (25, " ".join(base))]
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := split(t)) else set() for i, t in rows}
    links = {(a, b) for a, b in combinations(sets, 2) if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    want = {i: (group[i], sum(i in pair for pair in links)) for i in sets}
    assert {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(documents(spark, rows)).collect()} == want
    assert similar_documents(documents(spark, [])).collect() == []


def test_unnamed_and_repeated_rows_are_grouped(spark, odd_rows):
    rows = similar_documents(documents(spark, odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    assert [r.class_id for r in rows if r.doc_id in (1, 2, 3)] == [1, 1, 1]
    assert sorted(r.class_id for r in rows if r.doc_id is None)[0] == 1


def test_leaks_need_question_and_answer(spark):
    items = spark.createDataFrame(
        [(1, words(40, 7), None), (2, words(30, 8), "the answer is a number"), (3, None, None), (4, words(150, 9), None)],
        "item_id int, question string, answer string",
    )
    docs = documents(spark, [
        (1, words(500, 10) + " " + words(40, 7).upper() + ". " + words(90, 11)), (2, words(30, 8)),
        (3, words(30, 8) + " so, the answer is a number!"), (4, words(150, 9)), (5, None), (6, ""), (7, words(40, 7)[:60]),
    ])
    assert sorted((r.doc_id, r.item_id) for r in contaminated_documents(docs, items).collect()) == [(1, 1), (3, 2), (4, 4)]
    assert contaminated_documents(docs, items.limit(0)).collect() == []


def test_edited_and_partly_quoted_items_are_leaks(spark):
    short, long = words(12, 20).split(), words(150, 21).split()
    items = spark.createDataFrame([(1, " ".join(short), None), (2, " ".join(long), None)], "item_id int, question string, answer string")
    around = words(200, 22)
    docs = documents(spark, [
        (1, " ".join([around, *short[:6], "edited", *short[7:], around])), (2, " ".join([around, *long[:100], around])),
        (3, " ".join([around, *long[45:100], around])), (4, " ".join([around, *short[:4], around, *long[:20]])), (5, " ".join(sorted(long))),
    ])
    assert sorted((r.doc_id, r.item_id) for r in contaminated_documents(docs, items).collect()) == [(1, 1), (2, 2), (3, 2)]


TEXTS = [None, "", "Hello  world\n\n x", "a<|endoftext|>  b", "é漢字 😀 don't", "aaaa" * 3000, "tab\t\tend ", " \x1c y", "one two"]


def test_byte_pairs_and_token_files_agree_with_the_library(spark):
    definition = tokenizer_definition()
    library = Tokenizer.from_str(definition)
    docs = documents(spark, list(enumerate(TEXTS)))
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    rows = decode_texts(encode_texts(docs, definition), definition).collect()
    assert {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in rows} == want
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}
    manifest = write_token_files(docs, scratch_path(spark, "tokens"), definition, end_id=0)
    read = sorted(read_token_files(manifest).collect())
    assert [np.frombuffer(r.token_ids, "<u4").tolist() for r in read] == [want[i] + [0] for i in sorted(want)]
    assert [r.start for r in read] == [sum(len(want[j]) + 1 for j in range(i)) for i in range(len(want))]
    found = [TokenFile(r.file).find(2) for r in manifest.collect()]
    assert [f.tolist() for f in found if f is not None] == [want[2] + [0]]
    empty = write_token_files(documents(spark, []), scratch_path(spark, "tokens"), definition)
    assert read_token_files(empty).collect() == []


def test_long_words_merge_as_in_the_library():
    definition = tokenizer_definition()
    library, pairs = Tokenizer.from_str(definition), BytePairs(definition)
    drawn = np.random.default_rng(6)
    texts = ["".join(drawn.choice(list(letters), 9000)) for letters in ("etaoinshr", "ab", "=-", "0123456789", "é漢字a")]
    texts += ["a" * 5001, f"<|endoftext|>{texts[0]}<|endoftext|><|endoftext|> {texts[1]}\n{texts[0]}", "x"]
    ids, counts = pairs.encode(texts)
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(w) for w in want] and ids.tolist() == sum(want, [])


def test_quality_votes_learn_from_labels(spark):
    good = [(i, words(60, i).capitalize() + ".") for i in range(60)]
    bad = [(100 + i, words(60, i).upper().replace(" ", "!! ")) for i in range(60)]
    docs = documents(spark, good + bad + [(200, None), (201, "")])
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good[::2] + bad[::2]] + [(1, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert min(scores[i] for i, _ in good) > 0.9 and max(scores[i] for i, _ in bad) < 0.1 and scores[200] == scores[201] == 0
    kept = keep_good_texts(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, _ in good}
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5, 0.0}


def test_personal_data_and_credentials(spark):
    # addresses, numbers and keys made up for the test
    secrets = [f"so password={'%018x' % (7**i)} it goes" for i in range(20, 24)] * 5
    texts = [None, "", "é mail a.b@c.example.org now", "10.0.0.256 and 10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "extraordinarily long9words"]
    docs = documents(spark, list(enumerate(texts + secrets)))
    model = fit_secrets(docs)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs, model).collect()}
    assert [found[i] for i in range(7)] == [[], [], [("email", 7, 24)], [("ip", 15, 23)], [("card", 0, 19)], [("phone", 0, 17)], []]
    assert all([s[0] for s in found[i]] == ["secret"] for i in range(7, 27))
    redacted = {r.doc_id: r.text for r in redact_texts(docs, model).collect()}
    assert redacted[0] is None and redacted[2] == "é mail <email> now" and redacted[7] == "so password=<secret> it goes"


def test_passwords_and_keys_with_punctuation(spark):
    # credentials made up for the test
    tokens = [f'so token = "{7**i:040x}" it goes' for i in range(20, 40)] * 5
    prose = ["Note: well-known facts, as in: e.g. 12,000 words", "the key element: nothing", "at: 10:45 and ratio=3.14159"] * 20
    hidden = ["Tr0ub4dor&3", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"]
    texts = [f"my password: {hidden[0]}, yes", f"aws_secret_access_key = {hidden[1]}"]
    docs = documents(spark, list(enumerate(texts + prose + tokens)))
    redacted = {r.doc_id: r.text for r in redact_texts(docs, fit_secrets(docs)).collect()}
    assert [redacted[i] for i in range(2)] == ["my password: <secret>, yes", "aws_secret_access_key = <secret>"]
    assert [redacted[2 + i] for i in range(len(prose))] == prose


def test_candidates_are_judged_whole_and_outside_known_spans():
    # made up for the test: a value whose digits all come late, and many known spans
    late = "x" * 300 + "9a8B7c6D" * 5
    (found,) = candidates(f"token = {late} end", [])
    assert found[:2] == (8, 8 + len(late)) and found[2] & 0b1010 == 0b1010
    text = " ".join(f"id=abc{i:09d}xyz" for i in range(300))
    every = [c[:2] for c in candidates(text, [])]
    known = [(k % 4, s + k % 3, e + k) for k, (s, e) in enumerate(every[::7])]
    want = [(s, e) for s, e in every if not any(a < e and s < b for _, a, b in known)]
    assert [c[:2] for c in candidates(text, known[::-1])] == want


def test_events_fold_to_final_messages(spark):
    # chat turns made up for the test
    events = [
        (1, 0, 1, 1, "message", "user", "hi <|end|> <\\|x|>"), (1, 1, 2, 1, "delta", "assistant", "He"), (1, 1, 2, 2, "delta", None, "llo"),
        (1, 1, 2, 3, "regenerate", None, None), (1, 1, 2, 4, "delta", None, "Good "), (1, 1, 2, 5, "delta", None, "day"),
        (1, 2, 3, 1, "message", "user", "old"), (1, 2, 3, 2, "edit", None, "new"), (2, None, 4, 1, "message", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, turn int, message long, seq long, kind string, role string, text string")
    rendered = render_conversations(fold_events(log)).withColumn("turns", read_turns(F.col("formatted")))
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in rendered.collect()}
    assert turns == {1: [("user", "hi <|end|> <\\|x|>"), ("assistant", "Good day"), ("user", "new")], 2: [("", "")]}
    first = rendered.where("conv_id = 1").first()
    assert [first.formatted[s.start : s.end] for s in first.loss_spans] == ["Good day"]
    assert conversation_digests(fold_events(log)).where("conv_id = 1").first().loss_chars == 8
    tricky = spark.createDataFrame([("<|",), ("<\\|",), ("<\\\\||<",), ("\\",)], "t string")
    assert tricky.where(unescape(escape(F.col("t"))) != F.col("t")).count() == 0


def test_main_text_without_the_rest(spark):
    page = (
        "<html><head><title>T</title><script>if(a<b)'</p>'</script></head><body><header>Site</header><nav><a>Menu</a></nav>"
        "<div class='cookie-notice'>We set cookies</div>{0}<h1>Head &amp; tail</h1><p>One <b>t</b>wo<br>three<p>Four {2}"
        "<form><input>Send</form><div id=comments><p>Nice!</p></div>{1}<aside>More</aside><footer>End</footer></body>"
    )
    rows = [(i, "http://a.example/x", page.format("<article>", "</article>", i)) for i in range(5)]
    rows += [(10 + i, f"http://b.example/{i}", page.format('<div class="text">', "</div>", i)) for i in range(5)]
    rows += [(20, None, None), (21, "no url", ""), (22, "no url", "plain &lt; text")]
    pages = spark.createDataFrame([(*r, "h", "s") for r in rows], "page_id long, url string, html string, host string, slot string")
    got = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert got == {**{b + i: f"Head & tail One two three Four {i}" for b in (0, 10) for i in range(5)}, 20: "", 21: "", 22: "plain < text"}


def test_main_text_is_whole(spark):
    lead, body, card = words(40, 1), words(60, 2), "<article class=card>Read more</article>" * 3
    split_story = f"<body><div class=content><h1>Head</h1><p>{lead}</p><div class=text>{body}</div></div><div id=comments>Nice</div></body>"
    story = f"<body><div class=story><h1>Head</h1>{body}</div>{{}}</body>"
    named = "<body><{0} class='{1}'><h1>Head</h1>" + body + "</{0}><div class='nav-menu'>Menu</div></body>"
    forms = {
        "a": ([split_story] * 4, f"Head {lead} {body}"), "b": ([story.format(""), story.format(card)] * 2, f"Head {body}"),
        "c": ([named.format("article", "post category-social")] * 3, f"Head {body}"),
        "d": ([named.format("div", "content has-sidebar")] * 3, f"Head {body}"), "e": ([named.format("div", "widget")] * 3, f"Head {body}"),
    }
    rows = [(i, f"http://{host}.example/{i}", html) for host, (pages, _) in forms.items() for i, html in enumerate(pages)]
    for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        assert r.text.startswith(forms[r.url[7]][1]), r.url
        assert "Menu" not in r.text and "Nice" not in r.text


def test_template_texts_go_whatever_their_elements_are_called(spark):
    story = [words(70, 40 + i) for i in range(8)]
    menu, rights = "<div class=x1><a>Start</a> <a>World</a> <a>Sport</a></div>", "<div class=x2>All rights are ours</div>"
    plain = "<body>{1}<svg/><div class=x3><h1>Head {0}</h1><svg-icon name=a></svg-icon><p>{2}</p></div>{3}</body>"
    beside = "".join(f"<div class={c}>Not the story</div>" for c in (
        "user-comments", "reader-comments", "commentList", "comment-thread", "newsletter-signup", "related-content", "google-ad",
    ))
    rows = [(i, f"http://a.example/{i}", plain.format(i, menu, story[i], rights)) for i in range(8)]
    rows += [(10 + i, f"http://b.example/{i}", f"<div class=y><p>{story[i]}</p></div>{beside}") for i in range(3)]
    rows += [(20 + i, f"http://c.example/{i}", f"<div class=z>{story[0]}</div>") for i in range(6)]
    rows += [(30, "http://d.example/", "<p>We have < 5 apples"), (31, "http://e.example/", "< 5 apples left"), (32, "http://f.example/", "ends in <a hr")]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: f"Head {i} {story[i]}" for i in range(8)} | {10 + i: story[i] for i in range(3)} | {20 + i: story[0] for i in range(6)}
    assert got == want | {30: "We have < 5 apples", 31: "< 5 apples left", 32: "ends in"}
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_rules_match_plain_counts(spark, odd_rows):
    rows = odd_rows + [(30, "x\nx\n \n\ny # x"), (31, "a b c a b c a " + words(60, 12))]
    got = Counter(tuple(r[c] for c in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for r in judge_quality(documents(spark, rows)).collect())
    want = Counter()
    for i, text in rows:
        w = split(text)
        runs = list(zip(w, w[1:], w[2:]))
        times = Counter(runs)
        covered = {k + j for k, r in enumerate(runs) if times[r] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if split(x)]
        want[i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)] += 1
    assert got == want
    assert judge_quality(documents(spark, [])).collect() == []


def prose(lang, seed, size=80):
    """Words of which a fifth are common ones of the language."""
    draw = np.random.default_rng(seed)
    return " ".join(draw.choice(COMMON_WORDS[lang]) if i % 5 == 0 else "".join(draw.choice(list("abcdefgh"), 7)) for i in range(size))


def test_verdicts_depend_on_the_text_alone(spark):
    junk = "#%$& 12 " * 10 + words(50, 1).upper()
    rows = [(i, prose("en", i), "en") for i in range(300)] + [(1000, prose("es", 1), "es"), (1001, prose("fr", 2), "en")]
    rows += [(1002, prose("de", 3), None), (1003, "z" * 7 + " " + " ".join("y" * (3 + i % 5) + chr(97 + i % 26) for i in range(90)), "it")]
    rows += [(2000 + i, junk, lang) for i, lang in enumerate(("en", "fr", "it", None))]

    def judge(part):
        return {r.doc_id: (r.kept, r.divergence) for r in judge_quality(spark.createDataFrame(part, "doc_id long, text string, lang string")).collect()}

    judged = judge(rows)
    assert {i for i, (kept, _) in judged.items() if not kept} == {2000, 2001, 2002, 2003}
    assert judge(rows[300:]) == {i: judged[i] for i, _, _ in rows[300:]}


def test_divergence_matches_a_plain_formula(spark):
    text = prose("de", 9) + " A, B: #1"

    def distance(counts, q):
        p = [c / sum(counts) for c in counts]
        parts = [x * np.log2(2 * x / (x + y)) for a, b in ((p, q), (q, p)) for x, y in zip(a, b) if x]
        return (sum(parts) / 2) ** 0.5

    w = split(text)
    letters = "".join(w)
    kinds = [len(re.findall(c, letters)) for c in ("[A-Z]", "[0-9]", "[.,;:]", "[#*$%&|<>]", r"[!?=+/\\_@~^]")]
    listed = [sum(x in members for x in w) for members in COMMON_WORDS.values()]
    rest = sum(all(x not in members for members in COMMON_WORDS.values()) for x in w)
    want = min((distance([*kinds, len(letters) - sum(kinds)], a) + distance([*listed, rest], b)) / 2 for a, b in REFERENCES.values())
    assert judge_quality(documents(spark, [(1, text)])).first().divergence == pytest.approx(want)
