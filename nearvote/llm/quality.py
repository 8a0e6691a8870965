"""Line-level quality filtering: drop non-prose lines, then reject documents that lose too much text.

All checks are row-level column expressions, so no shuffle is needed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearvote.functions.columns import evaluate_once, let
from nearvote.llm.arrays import index_range
from nearvote.llm.corpus import WHITESPACE_PATTERN, NON_WHITESPACE_PATTERN, select_texts

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Matches a full stop, or a question or exclamation mark that is not part of a run.
SENTENCE_END_PATTERN = r"[.…。！？।؟]|(?<![!?])[!?](?![!?])"
MENU_SEPARATOR_PATTERN = r" [|»›>·•/] "
REPEAT_WINDOW = 3
START_OFFSET_BITS = 32

# Link and button labels. A line is flagged only if the label is the entire line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "about us",
    "contact us",
    "log in",
    "sign in",
    "sign up",
    "next",
    "previous",
    "read more",
    "share",
    "back to top",
    "skip to content",
)
# Phrases found in legal footers, licence notices and banners.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our newsletter",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the line-level and document-level quality filters."""

    max_symbol_share: float = 0.1
    """Punctuation rule: maximum fraction of symbol characters in a line. A sentence terminator is also required."""

    menu_item_chars: int = 30
    """Navigation rule: a line is a menu if its delimited items average at most this length, or it is a single label."""

    menu_labels: tuple[str, ...] = MENU_LABELS

    notice_chars: int = 200
    """Boilerplate rule: maximum length of a line flagged for a phrase. Longer lines are assumed to just mention it."""

    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50

    def failure(self, line: Column) -> Column:
        """Return the name of the first rule that `line` fails, or null. Blank lines always pass."""
        length = F.length(line)
        separator_count = F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN))
        is_menu = let(
            separator_count,
            lambda count: (count > 0) & (length <= (count + 1) * self.menu_item_chars),
        )
        is_label = line.rlike(rf"\A\W*+{_build_phrase_pattern(self.menu_labels)}\W*\z")
        has_boilerplate = line.rlike(_build_phrase_pattern(self.boilerplate_phrases))
        is_symbol_heavy = (
            F.regexp_count(line, F.lit(SYMBOL_PATTERN)) > length * self.max_symbol_share
        )
        is_short = length <= self.notice_chars
        return (
            F.when(~line.rlike(NON_WHITESPACE_PATTERN), None)
            .when(is_menu | (is_short & is_label), "navigation")
            .when(is_short & has_boilerplate, "boilerplate")
            .when(~line.rlike(SENTENCE_END_PATTERN) | is_symbol_heavy, "punctuation")
        )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return `doc_id`, quality metrics, `kept` and the cleaned `text` for every input row, including duplicates.

    `base_failed` flags documents with too few words, or too many words in repeated trigrams, measured before
    cleaning. `kept` is false for those, and for documents whose failed lines hold more than `max_lost_share` of
    their characters. Null and empty texts have no words, so they fail. A value equal to its threshold passes.
    """
    tokenized = select_texts(docs).select(
        "doc_id",
        F.regexp_count("text", F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        F.array_remove(F.split("text", WHITESPACE_PATTERN), "").alias("words"),
        F.transform(
            F.split("text", "\n"),
            lambda line: F.struct(
                line.alias("text"), rules.failure(line).alias("failure")
            ),
        ).alias("lines"),
    )
    words, lines = F.col("words"), F.col("lines")
    tokenized = tokenized.withColumn(
        "windows", evaluate_once(F.sort_array(let(words, _hash_ngrams)))
    )
    non_blank_lines = F.filter(
        lines["text"], lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    failed_lines = F.filter(lines, lambda line: line["failure"].isNotNull())
    counts = {
        "n_words": F.size(words),
        "word_chars": _total_length(words),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": let(
            non_blank_lines,
            lambda texts: F.size(texts) - F.size(F.array_distinct(texts)),
        ),
        "n_repeat_words": let(
            words,
            lambda tokens: _count_repeated_words(
                tokens, let(F.col("windows"), _find_duplicate_candidates)
            ),
        ),
        **{
            f"n_{rule}_lines": _count_failed_lines(lines, rule)
            for rule in ("navigation", "boilerplate", "punctuation")
        },
    }
    metrics = F.struct(
        *[count.cast("long").alias(name) for name, count in counts.items()],
        (
            _total_length(failed_lines["text"])
            / F.greatest(_total_length(lines["text"]), F.lit(1))
        ).alias("lost_share"),
        F.array_join(
            F.filter(lines, lambda line: line["failure"].isNull())["text"], "\n"
        ).alias("text"),
    )
    metrics_df = tokenized.select(
        "doc_id", evaluate_once(metrics).alias("measures")
    ).select("doc_id", "measures.*")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    is_kept = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": is_kept})


def _total_length(strings: Column) -> Column:
    return F.length(F.array_join(strings, ""))


def _count_failed_lines(lines: Column, rule: str) -> Column:
    return F.size(F.filter(lines, lambda line: line["failure"] == rule))


def _ngram_at(words: Column, start: Column) -> Column:
    return F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))


def _hash_ngrams(words: Column) -> Column:
    """Pack each n-gram's hash (high bits) and start (low bits) into an integer, which sorts much faster than text."""
    starts = index_range(F.size(words) - REPEAT_WINDOW + 1)
    return F.transform(
        starts,
        lambda start: F.shiftleft(F.crc32(_ngram_at(words, start)), START_OFFSET_BITS)
        + start,
    )


def _find_duplicate_candidates(windows: Column) -> Column:
    """Return the start offsets of n-grams that share a hash, given the sorted output of `_hash_ngrams`."""
    pairs = F.zip_with(
        windows,
        F.slice(windows, 2, F.size(windows)),
        lambda a, b: F.when(
            F.shiftright(a.bitwiseXOR(b), START_OFFSET_BITS) == 0, F.array(a, b)
        ),
    )
    candidates = F.array_distinct(F.flatten(F.array_compact(pairs)))
    return F.transform(
        candidates,
        lambda packed: packed.bitwiseAND(2**START_OFFSET_BITS - 1).cast("int"),
    )


def _count_repeated_words(words: Column, starts: Column) -> Column:
    """Count the words covered by duplicate n-grams among those at `starts`. Sorting makes duplicates adjacent."""

    def build_window(start: Column) -> Column:
        return F.struct(_ngram_at(words, start).alias("text"), start.alias("start"))

    def count_covered_words(windows: Column) -> Column:
        def is_repeated(window: Column, index: Column) -> Column:
            prev_text, next_text = (
                F.get(windows, index + offset)["text"] for offset in (-1, 1)
            )
            return (window["text"] == prev_text) | (window["text"] == next_text)

        repeated_starts = F.filter(windows, is_repeated)["start"]
        positions = F.flatten(
            F.transform(
                repeated_starts,
                lambda start: F.sequence(start, start + REPEAT_WINDOW - 1),
            )
        )
        return F.size(F.array_distinct(positions))

    return let(F.sort_array(F.transform(starts, build_window)), count_covered_words)
