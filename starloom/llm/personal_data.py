"""Find personal data and credentials by weak supervision.

Email addresses, IP addresses, payment cards and phone numbers have patterns that
decide on their own. Credentials don't: every long run of letters and digits, and every
whole value after a credential name or an assignment, is a candidate, on which simple labelers vote (a pattern of known key forms, a gazetteer
of credential names in front of it, the sign of an assignment, the mixture of its
characters). Expectation-maximisation over the votes of all documents estimates how
reliable each labeler is, and a classifier of the candidates' looks is trained on
the resulting probabilities. Votes and looks take few distinct values, so only their
counts reach the driver, however large the corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import pieces

KINDS = ("email", "ip", "card", "phone", "secret")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_CANDIDATE = re.compile(r"[A-Za-z0-9]{12,}+")
_KEY_FORM = re.compile(r"A[KS]IA[0-9A-Z]{16}|gh[pousr][0-9A-Za-z]{36}|[0-9a-f]{16,}|[0-9A-F]{16,}")
_NAMES = "(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|bearer|credentials?)"
_NAMED = re.compile(rf"(?i){_NAMES}['\"]?\s{{0,3}}(?:[:=]|is\s)?\s{{0,3}}['\"]?$")
#: Values end at white space and quotes; addresses of pages are searched inside instead.
_WHOLE = r"['\"]?(?![A-Za-z]+://)([^\s'\":=/][^\s'\"]{4,}+)"
_ASSIGNED_VALUE = re.compile(rf"[:=]\s{{0,3}}{_WHOLE}")
_NAMED_VALUE = re.compile(rf"(?i){_NAMES}['\"]?\s{{1,3}}(?:is\s{{1,3}})?{_WHOLE}")
_NAME_PARTS = ("pass", "pwd", "secret", "token", "key", "auth", "bearer", "credential")
_ASSIGNED = re.compile(r"[:=]\s{0,3}['\"]?$")
_SWITCH = re.compile(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")
LABELERS = 4
_LOOKS = (4, 4, 4, 4, 2, 2)
_SPAN = "struct<kind:string,start:int,end:int>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """The spans that a pattern decides: number of the kind, start and end, in order."""
    out = [(0, *span) for span in _emails(text)]
    if _DIGIT.search(text):
        out += [(1, *m.span()) for m in _IP.finditer(text) if m[1] and all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                out.append((2, *m.span()))
        out += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return out


def candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Possible credentials outside the known spans: start, end, votes (a bit for each labeler) and looks."""
    spans = {m.span() for m in _CANDIDATE.finditer(text)} if _DIGIT.search(text) else set()
    lower = text.lower()
    named_values = _NAMED_VALUE.finditer(text) if any(part in lower for part in _NAME_PARTS) else ()
    for m in (*_ASSIGNED_VALUE.finditer(text), *named_values):
        value = m[1].rstrip(".,;)")
        if len(value) > 4 and not value.isalpha():
            spans.add((m.start(1), m.start(1) + len(value)))
    begins = sorted(s for _, s, _ in known)
    reach = list(accumulate((e for _, _, e in sorted(known, key=lambda k: k[1])), max))
    for start, end in sorted(spans):
        before_end = bisect_left(begins, end)
        if before_end and reach[before_end - 1] > start:
            continue
        value, before = text[start:end], text[max(0, start - 24) : start]
        digits, capitals = len(_DIGIT.findall(value)) / len(value), sum(map(str.isupper, value)) / len(value)
        switches, assigned = len(_SWITCH.findall(value)), bool(_ASSIGNED.search(before))
        named = bool(_NAMED.search(before)) and (digits > 0 or assigned and not value.isalpha())
        votes = bool(_KEY_FORM.fullmatch(value)), named, assigned, switches > 0
        looks = (
            min(3, int(digits * 5 + 0.99)), min(3, int(capitals * 4 + 0.5)), min(3, switches), min(3, len(value) // 12), int(assigned), int(named),
        )
        number = 0
        for value, size in zip(looks, _LOOKS):
            number = number * size + value
        yield start, end, sum(v << i for i, v in enumerate(votes)), number


def _one_hot(looks: np.ndarray) -> np.ndarray:
    columns = []
    for size in reversed(_LOOKS):
        looks, value = np.divmod(looks, size)
        columns.append(np.eye(size)[value])
    return np.concatenate([*columns, np.ones((len(looks), 1))], axis=1)


@dataclass
class SecretModel:
    """Whether candidates with given looks are credentials, and how often each labeler is right."""

    accepted: np.ndarray
    reliabilities: np.ndarray


def estimate_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each vote pattern to be a credential, and per labeler the shares of yes votes on others and on credentials.

    Expectation-maximisation with independent labelers, starting from the patterns that
    half of the labelers or more vote for.
    """
    yes = (votes[:, None] >> np.arange(LABELERS)) & 1
    belief = np.where(yes.mean(axis=1) >= 0.5, 0.95, 0.05)
    rates = np.zeros((2, LABELERS))
    for _ in range(rounds):
        logs = []
        for k, weight in enumerate(((1 - belief) * counts, belief * counts)):
            rates[k] = (weight @ yes + (0.1, 1.0)[k]) / (weight.sum() + (1.0, 1.25)[k])
            prior = (weight.sum() + 1) / (counts.sum() + 2)
            logs.append(np.log(prior) + yes @ np.log(rates[k]) + (1 - yes) @ np.log(1 - rates[k]))
        belief = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return belief, rates


def fit_secrets(docs: DataFrame) -> SecretModel:
    """Estimate the labelers' reliabilities and train the classifier on the candidates of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[int, int], int] = {}
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for _, _, votes, looks in candidates(text, pattern_spans(text)) if text else ():
                    counts[votes, looks] = counts.get((votes, looks), 0) + 1
        rows = [(*key, n) for key, n in counts.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("votes", "looks", "n"), r)) for r in rows], schema=pa.schema([("votes", pa.int64()), ("looks", pa.int64()), ("n", pa.int64())]))

    seen = docs.select("text").mapInArrow(run, "votes bigint, looks bigint, n bigint")
    rows = sorted(tuple(r) for r in seen.groupBy("votes", "looks").agg(F.sum("n").alias("n")).collect())
    total = int(np.prod(_LOOKS))
    if not rows:
        return SecretModel(np.zeros(total, bool), np.zeros((2, LABELERS)))
    votes, looks, counts = np.array(rows).T
    belief, rates = estimate_votes(votes, counts)
    features, weight = _one_hot(looks), np.sqrt(counts)
    model = np.zeros(features.shape[1])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(features @ model, -30, 30)))
        slope = (features * (weight * guess * (1 - guess))[:, None]).T @ features + 0.1 * np.eye(len(model))
        model += np.linalg.solve(slope, features.T @ (weight * (belief - guess)) - 0.1 * model)
    return SecretModel(_one_hot(np.arange(total)) @ model > 0, rates)


def all_spans(text: str | None, accepted: np.ndarray) -> list[tuple[int, int, int]]:
    """Number of the kind, start and end of all personal data in a text, by kind and start."""
    if not text:
        return []
    known = pattern_spans(text)
    done = 0
    for start, end in sorted(((a, b) for a, b, _, looks in candidates(text, known) if accepted[looks]), key=lambda s: (s[0], -s[1])):
        if end > done:  # else inside a longer one
            known.append((KINDS.index("secret"), start, end))
            done = end
    return known


def redact(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become the first one's."""
    if not spans:
        return text
    parts, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame, model: SecretModel) -> DataFrame:
    """The personal data in every text: doc_id and ``spans``, one row per input row.

    A span has its kind (one of KINDS), start and end (exclusive) in characters; spans
    are ordered by kind, then start. Spans of different kinds may overlap. Null and
    empty texts have no spans. Other columns are ignored.
    """
    accepted = model.accepted

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for piece in pieces(batches):
            found = [
                [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in all_spans(text, accepted)]
                for text in piece.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found, kind)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id bigint, spans array<{_SPAN}>")


def redact_texts(docs: DataFrame, model: SecretModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, with personal data in the column text replaced by its kind."""
    accepted = model.accepted

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = [redact(text, all_spans(text, accepted)) for text in piece.column("text").to_pylist()]
            at = piece.schema.get_field_index("text")
            yield piece.set_column(at, piece.schema.field(at), pa.array(texts, piece.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
