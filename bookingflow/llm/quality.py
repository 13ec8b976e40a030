"""Quality rules for documents: a table of thresholds on length, symbol, stop-word and
line ratios, compiled into one Spark expression without user functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookingflow.llm.columns import WORD_SPACES

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

# Frequent function words of the languages that the rules judge.
STOP_WORDS = {
    "de": "aber als am an auch auf aus bei bin bis das dass dem den der des die ein eine er es für hat ich ihr im in ist mit nach nicht noch oder sich sie sind so und uns vom von vor war wie wir zu zum zur".split(),
    "en": "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to was we were when which with you".split(),
    "es": "al como con de del el en es esta este la las lo los más mi muy no o para pero por que se sin su sus un una y ya yo".split(),
    "fr": "au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qu que qui sa se ses son sur un une vous".split(),
}


class Rule(NamedTuple):
    """``least <= ratio <= most``; None leaves a side open."""

    ratio: str
    least: float | None
    most: float | None


RULES = (
    Rule("word_length", 2.0, 20.0),
    Rule("symbols_per_word", None, 0.3),
    Rule("exclamations_per_word", None, 0.3),
    Rule("stop_words_found", 1.0, None),
    Rule("repeated_line_share", None, 0.5),
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW_WORDS`` words that occur twice or more."""

    def of_windows(keys: Column) -> Column:
        in_order = F.sort_array(keys)
        repeats = let(in_order, lambda s: F.exists(F.zip_with(s, F.slice(s, 2, F.greatest(F.size(s), F.lit(1))), lambda a, b: a == b), lambda same: F.coalesce(same, F.lit(False))))
        return F.when(repeats, _covered(keys)).otherwise(0)

    def _covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        twice = let(
            placed,
            lambda s: F.filter(
                F.transform(s, lambda e, j: F.when((F.get(s, j - 1)["k"] == e["k"]) | (F.get(s, j + 1)["k"] == e["k"]), e["i"])),
                lambda i: i.isNotNull(),
            ),
        )
        steps = let(F.sort_array(twice), lambda p: F.transform(p, lambda i, j: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(p, j + 1) - i, F.lit(WINDOW_WORDS)))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW_WORDS)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW_WORDS))))

    return F.when(F.size(words) > WINDOW_WORDS, let(windows(words), of_windows)).otherwise(0)


def quality(text: Column | str, rules: Sequence[Rule] = RULES, language: Column | None = None) -> Column:
    """A struct of the counts of a text, ``base_failed`` and ``kept``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word, equal to an earlier one) and ``n_repeat_words``. ``base_failed``:
    fewer than 10 words, or over a fifth of them repeated. ``kept``: not that, and within
    every rule. Null counts as empty and fails. Equal windows are told by 64-bit hashes.

    Stop words are judged only where they are known: in the languages of ``STOP_WORDS``. If
    ``language`` is null or not given, that takes a text mostly in the letters a to z.
    """
    language = F.lit(None).cast("string") if language is None else language
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    stops = F.split(F.lit(" ".join(sorted({w for words in STOP_WORDS.values() for w in words}))), " ")

    def counts(t: Column) -> Column:
        trimmed = F.btrim(t, F.lit(WORD_SPACES))
        words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
        lines = F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(WORD_SPACES)) != "")
        line_counts = let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("different")))
        word_counts = let(
            words,
            lambda w: F.struct(
                F.size(w).alias("n"),
                F.length(F.array_join(w, "")).alias("chars"),
                F.size(F.array_intersect(w, stops)).alias("stops"),
                _repeated_words(w).alias("repeated"),
            ),
        )
        return F.struct(
            word_counts.alias("words"),
            line_counts.alias("lines"),
            F.regexp_count(t, F.lit(f"[{SYMBOLS}]")).alias("symbols"),
            (F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit("")))).alias("exclamations"),
        )

    def has_list(t: Column, chars: Column) -> Column:
        return F.when(language.isNotNull(), language.isin(*STOP_WORDS)).otherwise(2 * F.regexp_count(t, F.lit("[A-Za-z]")) > chars)

    def verdict(t: Column, c: Column) -> Column:
        n = c["words"]["n"]
        some = F.greatest(n, F.lit(1))
        ratios = {
            "word_length": c["words"]["chars"] / some,
            "symbols_per_word": c["symbols"] / some,
            "exclamations_per_word": c["exclamations"] / some,
            # Different ones, against one for every 50 words and two at most.
            "stop_words_found": F.when(c["words"]["stops"] >= 2, 1.0).when(~has_list(t, c["words"]["chars"]), 1.0).otherwise((c["words"]["stops"] + 1) / (F.least(F.floor(n / 50), F.lit(2)) + 1)),
            "repeated_line_share": (c["lines"]["all"] - c["lines"]["different"]) / F.greatest(c["lines"]["all"], F.lit(1)),
        }
        within = [ratios[r.ratio] >= r.least for r in rules if r.least is not None] + [ratios[r.ratio] <= r.most for r in rules if r.most is not None]
        failed = (n < 10) | (100 * c["words"]["repeated"].cast("long") > 20 * n.cast("long"))
        return F.struct(
            n.cast("long").alias("n_words"),
            c["words"]["chars"].cast("long").alias("word_chars"),
            c["symbols"].cast("long").alias("n_symbols"),
            (c["lines"]["all"] - c["lines"]["different"]).cast("long").alias("n_dup_lines"),
            c["words"]["repeated"].cast("long").alias("n_repeat_words"),
            failed.alias("base_failed"),
            reduce(lambda a, b: a & b, within, ~failed).alias("kept"),
        )

    return let(text, lambda t: let(counts(t), lambda c: verdict(t, c)))


def _language(docs: DataFrame, column: str | None) -> Column | None:
    return F.col(column) if column in docs.columns else None


def quality_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: Sequence[Rule] = RULES, language_column: str | None = "lang") -> DataFrame:
    """One row per document with the fields of ``quality``; repeated rows stay repeated. The
    language is taken from ``language_column`` if the documents have it."""
    return docs.select(F.col(id_column).alias("id"), quality(text_column, rules, _language(docs, language_column)).alias("quality")).select("id", "quality.*")


def keep_good(docs: DataFrame, text_column: str = "text", rules: Sequence[Rule] = RULES, language_column: str | None = "lang") -> DataFrame:
    """The rows of ``docs``, all columns, whose text is kept."""
    return docs.filter(quality(F.col(text_column), rules, _language(docs, language_column))["kept"])
