"""A trigram index for finding the candidate documents that a regular expression may match (Cox, 2012).

Posting lists are stored as bitmaps, one per block of 64 consecutive ids. A trigram that occurs in every
document therefore does not become a hot key, and intersecting lists is a bitwise operation within each block.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as syntax
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearvote.llm.arrays import index_range
from nearvote.llm.corpus import doc_id_sort_key

BLOCK_BITS = 6
# A subpattern that matches more strings than this is not tracked exactly, which can only add candidates.
MAX_EXACT_STRINGS = 16
# Nested and intersected character classes, which Python parses differently from Spark's Java regex engine.
JAVA_ONLY_CHAR_CLASS = re.compile(r"(?<!\\)\[(?:\\.|[^\]\\])*?(?:\[|&&)")


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query: the AND of `terms` if `needs_all`, otherwise their OR. A term is a trigram or a subquery."""

    needs_all: bool
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *[
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            ]
        )

    def bitmap(self, postings: Mapping[str, Column]) -> Column:
        bitmaps = [
            postings[term] if isinstance(term, str) else term.bitmap(postings)
            for term in self.terms
        ]
        return reduce(
            Column.bitwiseAND if self.needs_all else Column.bitwiseOR, bitmaps
        )


MATCH_ALL = TrigramQuery(True, ())


def _and_query(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(term for term in dict.fromkeys(terms) if term != MATCH_ALL)
    )


def _or_query(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _query_from_strings(strings: set[str]) -> TrigramQuery:
    return _or_query(
        _and_query(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(strings)
    )


def regex_to_query(pattern: str) -> TrigramQuery:
    """Return a query that every lower-cased match satisfies, or `MATCH_ALL` if no trigram is required."""
    try:
        return (
            MATCH_ALL
            if JAVA_ONLY_CHAR_CLASS.search(pattern)
            else _as_query(_analyze_concatenation(regex_parser.parse(pattern)))
        )
    except re.error:
        return MATCH_ALL


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    return known if isinstance(known, TrigramQuery) else _query_from_strings(known)


def _analyze_concatenation(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    """Return the exact strings a sequence of regex nodes matches if there are few, otherwise a query they satisfy."""
    clauses, exact_strings = [], {""}
    for match_info in (_node(*node) for node in nodes):
        if isinstance(match_info, TrigramQuery):
            clauses, exact_strings = [
                *clauses,
                _query_from_strings(exact_strings),
                match_info,
            ], {""}
        elif len(exact_strings) * len(match_info) > MAX_EXACT_STRINGS:
            clauses, exact_strings = [
                *clauses,
                _query_from_strings(exact_strings),
            ], match_info
        else:
            exact_strings = {
                prefix + suffix for prefix, suffix in product(exact_strings, match_info)
            }
    return (
        _and_query([*clauses, _query_from_strings(exact_strings)])
        if clauses
        else exact_strings
    )


def _node(opcode, operand) -> set[str] | TrigramQuery:
    if opcode == syntax.LITERAL and operand < 128:
        return {chr(operand).lower()}
    if opcode == syntax.SUBPATTERN:
        return _analyze_concatenation(operand[-1])
    if opcode == syntax.IN:
        return _analyze_alternation([_node(*member) for member in operand])
    if opcode == syntax.BRANCH:
        return _analyze_alternation(
            [_analyze_concatenation(branch) for branch in operand[1]]
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = operand
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_alternation([{""}, _analyze_concatenation(body)])
        return _as_query(_analyze_concatenation(body)) if min_repeats else MATCH_ALL
    return (
        {""} if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT) else MATCH_ALL
    )


def _analyze_alternation(
    branches: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    is_exact = not any(isinstance(branch, TrigramQuery) for branch in branches)
    return set().union(*branches) if is_exact else _or_query(map(_as_query, branches))


def posting_position() -> list[Column]:
    """Return a document's `block` and its `bit` in that block's bitmaps. Rows with the same id share both."""
    bit_offset = doc_id_sort_key().bitwiseAND((1 << BLOCK_BITS) - 1).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    return [
        F.shiftright(doc_id_sort_key(), BLOCK_BITS).alias("block"),
        bit.alias("bit"),
    ]


def build_index(docs: DataFrame) -> DataFrame:
    """Build the postings (`trigram`, `block`, `bitmap`) for every byte trigram of the lower-cased texts.

    Persist the index to reuse it across searches. If it is searched directly, Spark builds only the queried postings.
    """
    lowercased = docs.select(
        *posting_position(), F.lower("text").cast("binary").alias("bytes")
    )
    starts = lowercased.withColumn(
        "start", F.explode(index_range(F.length("bytes") - 2))
    )
    trigram = F.substring("bytes", F.col("start") + 1, 3).cast("string")
    return (
        starts.withColumn("trigram", trigram)
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("bitmap"))
    )


def search_index(index: DataFrame, queries: list[TrigramQuery]) -> DataFrame:
    """Return each `block` that matches any of the `queries`, with a `candidates` array of one bitmap per query."""
    trigrams = sorted(set().union(*[query.trigrams() for query in queries]))
    postings = {
        trigram: F.bit_or(
            F.when(F.col("trigram") == trigram, F.col("bitmap")).otherwise(0)
        )
        for trigram in trigrams
    }
    candidates = F.array(*[query.bitmap(postings) for query in queries]).alias(
        "candidates"
    )
    blocks = (
        index.filter(F.col("trigram").isin(trigrams)).groupBy("block").agg(candidates)
    )
    return blocks.filter(F.exists("candidates", lambda bitmap: bitmap != 0))
