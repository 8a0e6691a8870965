"""Scan text for credentials using native DataFrame operations.

A trigram index selects the candidate documents for each rule, and the rule's regular expression runs only on
those. A rule with no required trigrams scans every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearvote.functions.columns import evaluate_once, let
from nearvote.llm.arrays import prefix_sums
from nearvote.llm.corpus import select_texts
from nearvote.llm.trigrams import (
    MATCH_ALL,
    build_index,
    posting_position,
    regex_to_query,
    search_index,
)
from nearvote.operators.joins import LookupTable


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost, non-overlapping matches of a Java regex.

    The pattern must never produce an empty match. A match whose capture `group` is shorter than `min_chars`
    is dropped, but still consumes its text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# Password and token assignments, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Credentials with a documented prefix or format.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("repository_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)
RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id` and the matched `spans` (`kind`, `start`, `end`) for every input row, including duplicates.

    Offsets are zero-based code point positions, and `end` is exclusive. Spans are sorted by start, then by
    rule, and spans from different rules may overlap. Null and empty texts have no spans. Pass `index` to reuse
    a stored `build_index` result for the same documents.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    queries = {
        rule: query
        for rule in rules
        if (query := regex_to_query(rule.pattern)) != MATCH_ALL
    }
    texts = select_texts(docs, *posting_position())
    if queries:
        candidates = search_index(
            build_index(docs) if index is None else index, list(queries.values())
        )
        texts = LookupTable.of(candidates).join(texts, ["block"], "left")

    def is_candidate(rule: SecretRule) -> Column:
        if rule not in queries:
            return F.lit(True)
        return (
            F.col("candidates")[list(queries).index(rule)].bitwiseAND(F.col("bit")) != 0
        )

    spans_by_rule = [
        F.when(is_candidate(rule), _matches(F.col("text"), rule, rank))
        for rank, rule in enumerate(rules)
    ]
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_rule))))
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return texts.select("doc_id", evaluate_once(spans).alias("spans"))


def _matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return the spans that match `rule`, or null if the pattern does not match.

    Spark does not return match offsets, so they are computed as prefix sums of the match and gap lengths.
    """

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def build_span(end: Column, length: Column) -> Column:
        sort_fields = [(end - length).alias("start"), F.lit(rank).alias("rank")]
        return F.struct(*sort_fields, F.lit(rule.kind).alias("kind"), end.alias("end"))

    def build_spans(match_lengths: Column) -> Column:
        gap_lengths = get_lengths(
            F.slice(F.split(text, rule.pattern), 1, F.size(match_lengths))
        )
        ends = prefix_sums(
            F.zip_with(gap_lengths, match_lengths, lambda gap, length: gap + length)
        )
        group_lengths = get_lengths(
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
        )
        valid_spans = F.zip_with(
            F.zip_with(ends, match_lengths, build_span),
            group_lengths,
            lambda span, n: F.when(n >= rule.min_chars, span),
        )
        return F.when(F.size(match_lengths) > 0, F.array_compact(valid_spans))

    return let(
        get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), 0)), build_spans
    )
