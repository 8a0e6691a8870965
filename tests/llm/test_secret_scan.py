"""Tests for secret scanning with a trigram index. All credentials are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearvote.llm import jobs
from nearvote.llm.secret_scan import BASE_RULES, RULES, find_secrets
from nearvote.llm.trigrams import MATCH_ALL, build_index, regex_to_query
from nearvote.workspace import write_out
from tests.llm.brute_force import find_base_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus,
    read_input_texts,
)

KEY = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
PATTERNS = [rule.pattern for rule in RULES] + [
    "ab(cd|e)?fg+h",
    "(abc)*x",
    "(foo|b.r)ba[zZ]{2}",
    "ab(?=c)cd|é(x|y)ww",
]


def holds(query, text):
    term_results = [
        term in text if isinstance(term, str) else holds(term, text)
        for term in query.terms
    ]
    return all(term_results) if query.needs_all else any(term_results)


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(deadline=None, max_examples=25, derandomize=True)
@given(st.data())
def test_every_match_satisfies_its_trigram_query(pattern, data):
    match = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert holds(regex_to_query(pattern), match.lower())


def test_extracts_required_trigrams():
    assign_query, access_query, hex_query = (
        regex_to_query(rule.pattern) for rule in BASE_RULES
    )
    assert (
        access_query.trigrams() == {"aki", "kia"}
        and not holds(access_query, "kia")
        and not holds(assign_query, "pass the keys")
    )
    assert (
        hex_query
        == regex_to_query("abc|.")
        == regex_to_query(r"\p{L}abc")
        == regex_to_query("[a[b]]cde")
        == MATCH_ALL
    )


def test_base_rule_spans_match_brute_force(spark):
    texts = [
        f"🚀é İ Token = \"{HEX}\" and API_KEY:'{KEY}'\napikey=12345678 passwd=1234567",
        f"token=secret= abcdefgh {KEY[:15]} {KEY[:16]} {KEY.lower()} {HEX[1:]} {HEX.upper()} toKen=12345678",
        f"{HEX} " * 3000,
    ]
    docs = create_corpus(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *texts,
            (-65, KEY),
            (63, KEY),
            (63, KEY),
            (63, "clean"),
            (None, KEY),
        ],
    )
    actual = [
        (row.doc_id, list(map(tuple, row.spans)))
        for row in find_secrets(docs, BASE_RULES).collect()
    ]
    assert sorted(actual, key=str) == sorted(
        [(row.doc_id, find_base_secrets(row.text)) for row in docs.collect()], key=str
    )


def test_scans_only_candidates_from_persisted_index(spark):
    docs = create_corpus(
        spark,
        [
            "-----BEGIN TEST PRIVATE KEY-----",
            f"ftp://me:example@host {HEX}",
            f"{KEY} {HEX}",
        ],
    )
    index = write_out(build_index(docs.filter("doc_id < 2")))
    kinds = [
        [span.kind for span in row.spans]
        for row in collect_sorted_by_id(find_secrets(docs, index=index))
    ]
    assert kinds == [["private_key"], ["url_password", "hex"], ["hex"]]


def test_empty_corpus(spark):
    assert find_secrets(create_corpus(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, medium_data):
    for row, text in zip(
        collect_sorted_by_id(jobs.secret_spans(spark, medium_data)),
        read_input_texts(medium_data),
        strict=True,
    ):
        spans = find_base_secrets(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
