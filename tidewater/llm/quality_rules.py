"""Quality rules: a table of thresholds compiled into one Spark projection, without user functions.

Words are the runs of characters other than space, tab and line ends.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT = 8  # words in a repeated window

# Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for with as on by this be are from or at was "
    "der die und den das von zu ist mit auf "
    "le les des et un une du pour que qui "
    "la de el en y los se las del por con"
).split()
LISTED = r"(?i)^(en|de|fr|es|eng|deu|ger|fra|fre|spa)([-_].*)?$"  # tags of these languages
FAMILIAR = r"[\P{L}A-Za-zªºßẞŒœŸÿÀÂÄÆÇÈÉÊËÎÏÔÖÙÛÜÁÍÓÚÑàâäæçèéêëîïôöùûüáíóúñ]++"  # all but the letters that they don't use


class Rule(NamedTuple):
    """A document passes if its ``measure`` lies from ``least`` to ``most``.

    ``stop_word_share`` only judges texts in the languages of STOP_WORDS.
    """

    measure: str
    least: float
    most: float


RULES = (
    Rule("mean_word_chars", 2.5, 12),
    Rule("symbols_per_word", 0, 0.1),
    Rule("exclamations_per_word", 0, 0.3),
    Rule("stop_word_share", 0.01, 1),
    Rule("duplicate_line_share", 0, 0.4),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` and its lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words in windows of REPEAT words that the text holds twice or more."""

    def covered(starts: Column) -> Column:
        spans = F.transform(starts, lambda x, i: F.least(F.lit(REPEAT), F.coalesce(F.get(starts, i + 1) - x, F.lit(REPEAT))))
        return F.aggregate(spans, F.lit(0), lambda total, x: total + x)

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))

        def starts(ordered: Column) -> Column:
            same = lambda x, i: (F.get(ordered, i)["hash"] == x["hash"])
            twice = F.filter(ordered, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
            return F.sort_array(F.transform(twice, lambda x: x["at"]))

        any_twice = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(any_twice, _let(_let(placed, starts), covered)).otherwise(0)

    def windows(hashes: Column) -> Column:
        """A hash for the window at each word; the last few windows are shorter and so unlike all others."""
        return F.transform(hashes, lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, REPEAT))))

    hashes = F.transform(words, lambda x: F.xxhash64(x))
    return F.when(F.size(words) > REPEAT, _let(_let(hashes, windows), repeated)).otherwise(0)


def measure(text: Column, lang: Column | None = None) -> Column:
    """A struct of the counts that the rules rest on.

    ``listed`` tells whether STOP_WORDS has the text's language: not if ``lang`` names another one,
    or if over 1% of its characters are letters that the listed languages don't use.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def counts(words: Column, marks: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(WORD)))
        symbols = F.length(F.replace(marks, F.lit("!"), F.lit("")))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).alias("n_lines"),
            F.size(F.filter(words, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words"),
            (F.length(marks) - symbols).alias("n_exclamations"),
            (named & (100 * F.length(F.regexp_replace(text, FAMILIAR, "")) <= F.length(F.array_join(words, "")))).alias("listed"),
        )

    named = F.lit(True) if lang is None else F.coalesce(F.rlike(F.trim(lang), F.lit(LISTED)) | (F.trim(lang) == ""), F.lit(True))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    marks = F.regexp_replace(text, f"[^{SYMBOLS}!]++", "")
    return _let(words, lambda w: _let(marks, lambda m: counts(w, m)))


def _ratios(m: Column) -> dict[str, Column]:
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    return {
        "n_words": m["n_words"],
        "mean_word_chars": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "exclamations_per_word": m["n_exclamations"] / words,
        "stop_word_share": m["n_stop_words"] / words,
        "duplicate_line_share": m["n_dup_lines"] / lines,
    }


def verdict(m: Column, rules: tuple[Rule, ...] = RULES, least_words: int = 20, most_repeat_percent: int = 30) -> tuple[Column, Column]:
    """Whether the measures ``m`` fail the base rules, and whether they pass those and ``rules``."""
    failed = (m["n_words"] < least_words) | (100 * m["n_repeat_words"] > most_repeat_percent * m["n_words"])
    ratios = _ratios(m)
    passes = (ratios[r.measure].between(r.least, r.most) | (F.lit(r.measure == "stop_word_share") & ~m["listed"]) for r in rules)
    passed = reduce(lambda a, b: a & b, passes, F.lit(True))
    return failed, ~failed & passed


def _lang(docs: DataFrame, lang_col: str) -> Column | None:
    return F.col(lang_col).cast("string") if lang_col in docs.columns else None


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES, lang_col: str = "lang"
) -> DataFrame:
    """The counts of each row of ``docs``, ``base_failed`` and ``kept``.

    Null, empty and blank texts have no words and fail. Repeated rows are judged alike. ``lang_col``
    has language tags; without that column, or where it is null, the letters of the text decide.
    """
    m = F.col("m")
    failed, kept = verdict(m, rules)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return docs.select(F.col(id_col), measure(F.col(text_col), _lang(docs, lang_col)).alias("m")).select(
        id_col, *(m[c].alias(c) for c in counts), failed.alias("base_failed"), kept.alias("kept")
    )


def keep_good_documents(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES, lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns."""
    return docs.where(_let(measure(F.col(text_col), _lang(docs, lang_col)), lambda m: verdict(m, rules)[1]))
