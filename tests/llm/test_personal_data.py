"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ripplewatch.llm import jobs
from ripplewatch.llm.personal_data import (
    BASE_KINDS,
    MIN_SCORE,
    _find_spans,
    mask_personal_data,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def _extract_digits(text):
    return [int(c) for c in text if c in "0123456789"]


def _is_luhn_valid(digits):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(doubled[d] if i % 2 else d for i, d in enumerate(reversed(digits))) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 14 <= len(_extract_digits(s)) <= 19
        and _is_luhn_valid(_extract_digits(s)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda s: 10 <= len(_extract_digits(s)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii(text):
    return [
        (s.kind, text[s.start : s.end])
        for s in _find_spans(pa.array([text]), MIN_SCORE)[0]
    ]


TEXT_FRAGMENTS = [
    *"a@.+-_ (é😀0",
    *"b.c|x@y.z|1.2|255.|256|4111|1111 |+15550| order ".split("|"),
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_kinds_match_reference_patterns(text):
    (spans,) = _find_spans(pa.array([text]), MIN_SCORE)
    assert [
        span[:3] for span in spans if span.kind in BASE_KINDS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("pay 4111 1111 1111 1111 now", [("card", "4111 1111 1111 1111")]),
        ("pay 4111 1111 1111 1112 now", []),
        ("4111 1111 1111 1111 2024", []),
        ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
        (
            "to GB82 WEST 1234 5698 7654 32 OK",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("to GB83WEST12345698765432", []),
        ("SSN 123-45-6789", [("ssn", "123-45-6789")]),
        ("serial 123-45-6789", []),
        ("SSN 666-45-6789", []),
        ("call 202-555-0142", [("local_phone", "202-555-0142")]),
        ("score 202-555-0142", []),
        ("call +1 (202) 555-0142", [("phone", "+1 (202) 555-0142")]),
        ("from 2001:db8::8a2e:370 at 12:30:45", [("ipv6", "2001:db8::8a2e:370")]),
        ("version 1.2.3.4, not 1.2.3.256", [("ip", "1.2.3.4")]),
        ('token = "00ff00ff00ff", password: required', [("secret", "00ff00ff00ff")]),
        # These credentials are fake test values.
        ("DB_PASSWORD=made4up4test", [("secret", "made4up4test")]),
        ("(access_token=made.up.4.test).", [("secret", "made.up.4.test")]),
        (
            '{"password": "made up \\" test", "a": "b"}',
            [("secret", 'made up \\" test')],
        ),
        ("build passwd=made4up4test", [("secret", "made4up4test")]),
        ("password=made2up!99xyz next", [("secret", "made2up!99xyz")]),
        ("token_count=123456789, the secret: well-kept.", []),
        (
            "ES91 2100 0418 4502 0005 1332 2024",
            [("iban", "ES91 2100 0418 4502 0005 1332")],
        ),
    ],
)
def test_detection_uses_checksums_and_context(text, expected):
    assert detect_pii(text) == expected


@given(st.text("0123456789", min_size=12, max_size=26), st.integers(0, 99))
def test_detects_iban_iff_check_digits_are_valid(account, check_digits):
    # In the mod-97 checksum, the letters N and L map to 23 and 21.
    iban = f"NL{check_digits:02d}{account}"
    is_valid = int(f"{account}2321{check_digits:02d}") % 97 == 1
    valid_iban = f"NL{98 - int(f'{account}232100') % 97:02d}{account}"
    assert ("iban", valid_iban) in detect_pii(valid_iban) and (
        ("iban", iban) in detect_pii(iban)
    ) == is_valid


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a.", "1.2.x", "a@"])
def test_scans_long_repetitive_text_in_linear_time(unit):
    assert detect_pii(unit * 300_000 + "! x@y.z 1.2.3.4") == [
        ("email", "x@y.z"),
        ("ip", "1.2.3.4"),
    ]


def test_masking_replaces_only_detected_spans(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["😀 jo@example.com, 4111111111111111@example.org!"] * 2,
    ]
    masked = [*EDGE_CASE_TEXTS, *["😀 [EMAIL], [EMAIL]!"] * 2]
    docs, expected = (
        with_conflicting_columns(documents(spark, [(None, text) for text in text_list]))
        for text_list in (texts, masked)
    )
    assert mask_personal_data(docs).collect() == expected.collect()
    assert mask_personal_data(docs.limit(0)).collect() == []


def test_job_lists_and_counts_spans(spark, medium_dir):
    texts = dict(
        jobs.read_corpus_table(spark, medium_dir, "documents")[
            "doc_id", "text"
        ].collect()
    )
    rows = jobs.personal_data_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
