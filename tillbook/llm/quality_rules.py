"""Rule-based quality filtering: remove non-prose lines, then assess documents by the loss.

All logic is written as per-row column expressions, so the operator needs neither Python workers
nor a shuffle, and runs in O(n log n) for a text of n words.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.checks import Checks, first_failure
from tillbook.llm.documents import (
    pack_row,
    unpack_with_text,
    sanitize_text,
    with_struct_fields,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SENTENCE_PUNCTUATION_PATTERN = r"[.!?…。！？؟।]|:\s*$"
# Matches a symbol, or each mark in a run of two or more exclamation or question marks.
_NOISE_SYMBOL_PATTERN = r"[#*$%&<>!?=~^{}](?<![^!?][!?](?![!?]))"
_MENU_SEPARATOR_PATTERN = r"[|»›•·>]"

# Link labels that indicate site navigation when they make up a whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next page",
    "previous page",
    "back to top",
    "read more",
    "skip to content",
    "contact us",
    "share this",
)

# Phrases that indicate a legal, cookie or subscription notice.
NOTICE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of use",
    "terms of service",
    "use cookies",
    "uses cookies",
    "cookie policy",
    "enable javascript",
    "subscribe to our",
    "powered by",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality checks.

    Attributes:
        min_words: The minimum number of words in a document.
        max_repeat_percent: The maximum percentage of its words in repeated 3-word windows.
        max_lost_share: The maximum fraction of its characters in removed lines.
        max_loud_share: The maximum fraction of a line that is noise symbols, such as `#` or `!!`.
        max_menu_item_chars: A line of three or more separated items is a menu if their average
            length is at most this.
        max_notice_chars: Longer lines are not boilerplate, even if they match `notice_phrases`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.35
    max_loud_share: float = 0.1
    max_menu_item_chars: int = 30
    max_notice_chars: int = 160
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    notice_phrases: tuple[str, ...] = NOTICE_PHRASES


def line_checks(line: Column, rules: QualityRules) -> Checks:
    """Return the checks that a line must pass to be kept, keyed by rule name."""
    length = F.length(line)
    item_count = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN)) + 1
    is_menu = (item_count >= 3) & (length / item_count <= rules.max_menu_item_chars)
    is_nav_label = line.rlike(
        rf"(?iU)^\W*+(?:{_build_alternation_pattern(rules.navigation_labels)})\W*+$"
    )
    has_notice = line.rlike(
        rf"(?iu)\b(?:{_build_alternation_pattern(rules.notice_phrases)})\b"
    )
    noise_count = F.regexp_count(line, F.lit(_NOISE_SYMBOL_PATTERN))
    is_low_noise = noise_count <= F.greatest(F.lit(2), length * rules.max_loud_share)
    return {
        "navigation": ~(is_menu | is_nav_label),
        "boilerplate": (length > rules.max_notice_chars) | ~has_notice,
        "punctuation": line.rlike(_SENTENCE_PUNCTUATION_PATTERN) & is_low_noise,
    }


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add each document's quality metrics, its text without failing lines, and pass/fail flags.

    Words are split on ASCII whitespace and lines on `\\n`. The added columns are:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank duplicates of an earlier line)
      and `n_repeat_words` (words in repeated 3-word windows), computed on the original text.
    - `base_failed`: whether the original text is too short or too repetitive.
    - `kept`: whether it passes both of those checks and is within `max_lost_share`.
    - `navigation_lines`, `boilerplate_lines`, `punctuation_lines`: counts of removed lines, by the
      first rule that they fail. Blank lines are always kept.
    - `lost_share` and `clean_text`.

    A null or empty text has zero counts and is not kept. Rows are processed independently, so ids,
    duplicates and order do not matter.
    """
    return with_struct_fields(
        documents, _let(sanitize_text(), lambda text: _assess_text(text, rules))
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return documents that pass `assess_quality`, with their original columns and cleaned text."""
    assessed = assess_quality(pack_row(documents, text=sanitize_text()), rules)
    return unpack_with_text(assessed.filter("kept"), "clean_text")


def _assess_text(text: Column, rules: QualityRules) -> Column:
    def check_line(line: Column) -> Column:
        failed_rule = F.when(
            line.rlike(_WORD_PATTERN), first_failure(line_checks(line, rules))
        )
        return F.struct(line.alias("text"), failed_rule.alias("fault"))

    def summarize(words: Column, lines: Column) -> Column:
        nonblank = F.filter(lines["text"], lambda line: line.rlike(_WORD_PATTERN))
        removed = F.filter(lines, lambda line: line["fault"].isNotNull())
        retained = F.filter(lines, lambda line: line["fault"].isNull())
        lost_share = F.length(F.array_join(removed["text"], "")) / F.greatest(
            F.length(text), F.lit(1)
        )
        is_repetitive = (
            100 * words["repeated"] > rules.max_repeat_percent * words["count"]
        )
        base_failed = (words["count"] < rules.min_words) | is_repetitive

        def count_removed_lines(rule: str) -> Column:
            count = F.size(
                F.filter(lines["fault"], lambda failed_rule: failed_rule == rule)
            )
            return count.cast("long").alias(f"{rule}_lines")

        return F.struct(
            words["count"].alias("n_words"),
            words["chars"].alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN))
            .cast("long")
            .alias("n_symbols"),
            (F.size(nonblank) - F.size(F.array_distinct(nonblank)))
            .cast("long")
            .alias("n_dup_lines"),
            words["repeated"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
            *map(count_removed_lines, line_checks(text, rules)),
            lost_share.alias("lost_share"),
            F.array_join(retained["text"], "\n").alias("clean_text"),
        )

    parts = F.struct(
        _let(
            F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), _compute_word_metrics
        ).alias("words"),
        F.transform(F.split(text, "\n"), check_line).alias("lines"),
    )
    return _let(parts, lambda part: summarize(part["words"], part["lines"]))


def _compute_word_metrics(words: Column) -> Column:
    def build_window(first_word: Column, i: Column) -> Column:
        content_hash = F.xxhash64(first_word, F.get(words, i + 1), F.get(words, i + 2))
        return F.struct(content_hash.alias("content"), i.alias("start"))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    starts = _let(
        F.sort_array(F.transform(first_words, build_window)),
        _find_repeated_window_starts,
    )
    return F.struct(
        F.size(words).cast("long").alias("count"),
        F.length(F.array_join(words, "")).cast("long").alias("chars"),
        _let(starts, _count_covered_words).alias("repeated"),
    )


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start offsets of repeated windows. `windows` must be sorted by content."""

    def is_repeated(window: Column, i: Column) -> Column:
        prev_hash, next_hash = (
            F.get(windows, i + offset)["content"] for offset in (-1, 1)
        )
        return (window["content"] == prev_hash) | (window["content"] == next_hash)

    return F.sort_array(F.filter(windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(3))
    )
    return F.aggregate(
        new_word_counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of once per array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"
