"""Rule-based text quality: plain counts, and the divergence from what a language usually looks like.

Everything here is an expression over columns; no Python runs in tasks. A text is
described by counts and by two histograms: its characters by class, and its words by
whether they are common words of a language. A text is kept if its Jensen-Shannon
distance to what running prose of some language looks like is small. The references
are fixed, so the verdict on a text never depends on the rest of the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Frequent short words by language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "on", "with", "as", "by", "at", "this", "from", "be"),
    "de": ("der", "die", "und", "das", "von", "zu", "mit", "den", "ist", "des", "auf", "für", "nicht", "ein", "eine", "dem", "im", "sich"),
    "fr": ("le", "les", "et", "des", "est", "du", "un", "une", "pour", "dans", "sur", "par", "au", "aux", "avec", "pas", "ce", "il"),
    "es": ("el", "los", "y", "las", "del", "se", "por", "con", "una", "su", "para", "es", "al", "lo", "como", "más", "o", "no"),
}
CHARACTER_CLASSES = {"capital": "A-Z", "digit": "0-9", "stop": ".,;:", "symbol": "#*$%&|<>", "mark": "!?=+/\\\\_@~^"}
#: About how running prose of each language divides: the characters of its words by class (the rest
#: last), and its words by the lists of COMMON_WORDS that they are in (none of them last).
REFERENCES = {
    "en": ((0.03, 0.01, 0.025, 0.0, 0.005, 0.93), (0.25, 0.0, 0.0, 0.005, 0.745)),
    "de": ((0.05, 0.01, 0.025, 0.0, 0.005, 0.91), (0.02, 0.22, 0.01, 0.005, 0.745)),
    "fr": ((0.03, 0.01, 0.025, 0.0, 0.005, 0.93), (0.005, 0.015, 0.19, 0.0, 0.79)),
    "es": ((0.03, 0.01, 0.025, 0.0, 0.005, 0.93), (0.005, 0.0, 0.01, 0.19, 0.795)),
}


def _count(text: Column, members: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"[{members}]+", ""))


def _repeated_run_words(words: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside runs of three that occur twice or more in the text.

    Runs are compared by 64-bit hashes. Their places are sorted by hash, so that equal
    runs are neighbours, and the places of repeated ones then by position.
    """
    runs = F.transform(
        "words", lambda w, i: F.when(i < F.size("words") - 2, F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    )
    found = words.withColumn("runs", F.slice(runs, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))))
    found = found.withColumn(
        "placed",
        F.when(
            F.size(F.array_distinct("runs")) < F.size("runs"),
            F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("run"), i.alias("place")))),
        ),
    )
    repeated = F.filter(
        "placed",
        lambda e, i: (e["run"] == F.get("placed", i - 1)["run"]) | (e["run"] == F.get("placed", i + 1)["run"]),
    )
    places = F.sort_array(F.transform(repeated, lambda e: e["place"]))
    covered = F.aggregate(
        places, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda done, place: F.struct(place.alias("last"), (done["n"] + F.least(F.lit(3), place - done["last"])).alias("n")),
        lambda done: done["n"],
    )
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("runs", "placed")


def text_counts(docs: DataFrame) -> DataFrame:
    """Count what the rules look at, one row per input row.

    Returns doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and
    the histograms ``characters`` and ``common`` as arrays of counts.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = docs.select(
        "doc_id", "lang", text.alias("text"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"),
    )
    counted = _repeated_run_words(words).withColumn("word_chars", F.length(F.array_join("words", "")).cast("bigint"))
    every = reduce(lambda a, b: a + b, COMMON_WORDS.values())
    counted = counted.withColumn("frequent", F.filter("words", lambda w: w.isin(*every)))
    kinds = [_count(F.col("text"), members) for members in CHARACTER_CLASSES.values()]
    counted = counted.withColumn("kinds", F.array(*kinds))

    def listed(words: tuple[str, ...]) -> Column:
        return F.size(F.filter("frequent", lambda w: w.isin(*words)))

    return counted.select(
        "doc_id", "lang", F.size("words").cast("bigint").alias("n_words"), "word_chars",
        _count(F.col("text"), CHARACTER_CLASSES["symbol"]).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"), "n_repeat_words",
        F.concat(
            "kinds", F.array((F.col("word_chars") - F.aggregate("kinds", F.lit(0), lambda a, b: a + b)).cast("int"))
        ).alias("characters"),
        F.array(*(listed(words) for words in COMMON_WORDS.values()), F.size("words") - F.size("frequent")).alias("common"),
    )


def _shares(histogram: Column) -> Column:
    total = F.greatest(F.aggregate(histogram, F.lit(0).cast("bigint"), lambda a, b: a + b), F.lit(1))
    return F.transform(histogram, lambda n: n / total)


def _distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two arrays of shares."""

    def part(a: Column, middle: Column) -> Column:
        return F.when(a > 0, a * F.log2(a / middle)).otherwise(0.0)

    pairs = F.zip_with(shares, reference, lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(pairs, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def judge_quality(docs: DataFrame, most_distant: float = 0.2, least_words: int = 50) -> DataFrame:
    """Count, compare and judge every text, one row per input row.

    Reads doc_id, text and lang; words are runs of characters other than ASCII white
    space. Returns the counts of :func:`text_counts`, ``base_failed`` (fewer than 50
    words, or more than half of them in repeated runs of three), ``divergence`` and
    ``kept``: neither failed nor, for texts of ``least_words`` or more, with a divergence
    above ``most_distant``.

    The divergence is the mean distance of both histograms to the nearest of REFERENCES,
    whichever language the text is labelled with, as labels can be wrong or missing. The
    common words of a language without a reference are unknown: its texts may also be as
    far as their characters alone are. Null and empty texts have no words and fail.
    Repeated rows are judged alike; other columns are ignored.
    """
    characters, words = _shares(F.col("characters")), _shares(F.col("common"))
    by_character = {key: _distance(F.col("character_shares"), F.array(*map(F.lit, key))) for key, _ in REFERENCES.values()}
    both = [
        (by_character[key] + _distance(F.col("common_shares"), F.array(*map(F.lit, common)))) / 2 for key, common in REFERENCES.values()
    ]
    nearest = F.when(F.col("lang").isin(*REFERENCES) | F.col("lang").isNull(), F.least(*both)).otherwise(
        F.least(*both, *by_character.values())
    )
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return (
        text_counts(docs).withColumns({"character_shares": characters, "common_shares": words})
        .withColumns({"divergence": nearest, "base_failed": failed})
        .withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < least_words) | (F.col("divergence") <= most_distant)))
        .drop("character_shares", "common_shares")
    )
