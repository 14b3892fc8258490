"""Detect and mask personal data (PII) with regexes, checksum validation and context scoring."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from ripplewatch.llm.tasks import apply_in_chunks, text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

# Context words that suggest a nearby number is a non-personal identifier.
_NON_PII_CONTEXT_WORDS = frozenset(
    "build invoice isbn model order part serial sku tracking version".split()
)
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


def _extract_digits(candidate: str) -> str:
    return re.sub("[^0-9]", "", candidate)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the ISO 13616 checksum: with the first four characters moved last, mod 97 is 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_card(candidate: str) -> bool:
    digits = _extract_digits(candidate)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_iban(candidate: str) -> bool:
    compact = candidate.replace(" ", "")
    return 15 <= len(compact) <= 34 and passes_mod_97(compact)


def _is_phone(candidate: str) -> bool:
    return 10 <= len(_extract_digits(candidate)) <= 15


def _is_ipv4(candidate: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(candidate: str) -> bool:
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return sum(map(bool, candidate.split(":"))) >= 3


def _is_social_security_number(candidate: str) -> bool:
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_like_secret(candidate: str) -> bool:
    """Reject plain words, as in "password: required", and values without any letters."""
    return not candidate.replace("-", "").isalpha() and any(map(str.isalpha, candidate))


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of personal data.

    ``trigger`` is a cheap RE2 prefilter that selects the texts to search for ``pattern``. The
    leftmost, non-overlapping matches are validated with ``confirm``. If ``sheds_groups`` is set,
    a failed match is retried with trailing space-separated groups removed one at a time. The base
    ``score`` increases if a context word in ``cues`` is nearby and decreases if a non-PII one is.
    """

    kind: str
    trigger: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    cues: str
    sheds_groups: bool = False

    def _confirmed(self, candidate: str) -> str:
        while candidate and not self.confirm(candidate):
            candidate = candidate.rpartition(" ")[0] if self.sheds_groups else ""
        return candidate

    def find(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if confirmed := self._confirmed(match.group()):
                start = match.start()
                end = match.start() + len(confirmed)
                context_start = max(0, start - CONTEXT_CHARS)
                context = text[context_start:start], text[end : end + CONTEXT_CHARS]
                words = set(_CONTEXT_WORD.findall(" ".join(context).lower()))
                evidence = bool(words.intersection(self.cues.split())) - bool(
                    words & _NON_PII_CONTEXT_WORDS
                )
                score = min(1.0, round(self.score + CONTEXT_WEIGHT * evidence, 2))
                yield Span(self.kind, start, end, score)


# Matches a credential key, such as DB_PASSWORD or "secret_key", up to the start of its value.
_CREDENTIAL = (
    r"(?i)(?:password|passwd|passphrase|secret|token|api[_-]?key)(?:[_-]\w{1,20})?"
    r"""["']?[ \t]{0,8}[:=][ \t]{0,8}"""
)

# The first four have base scores high enough that context cannot lower them below MIN_SCORE. Their
# lookbehinds and possessive quantifiers do not affect matches; they keep the search linear on long
# character runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        "contact email mail write",
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4,
        0.8,
        "address client host ip login server",
    ),
    Recognizer(
        "card",
        "[0-9]([ -]?[0-9]){13}",
        "[0-9]++(?:[ -][0-9]++)*+",
        _is_card,
        0.8,
        "amex card carte credit debit karte mastercard payment tarjeta visa",
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.8,
        "call fax mobile phone tel telefon telephone",
    ),
    Recognizer(
        "iban",
        "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        r"\b[A-Z]{2}[0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} (?=[A-Z]*[0-9])[A-Z0-9]{1,4})\b",
        _is_iban,
        0.8,
        "account bank compte cuenta iban konto transfer",
        sheds_groups=True,
    ),
    Recognizer(
        "ipv6",
        ":[0-9A-Fa-f]{0,4}:",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
        0.6,
        "address client host ip ipv login server",
    ),
    Recognizer(
        "ssn",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        0.5,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "local_phone",
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?<![\w+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        bool,
        0.3,
        "call fax mobile phone tel telefon telephone",
    ),
    Recognizer(
        "secret",
        "[:=]",
        _CREDENTIAL
        + r"""(?:"\K(?:[^"\\\n]|\\.){6,256}+(?=")|'\K[^'\n]{6,256}+(?='))""",
        bool,
        0.8,
        "access auth key login password secret token",
    ),
    Recognizer(
        "secret",
        "[:=]",
        _CREDENTIAL + r"""["']?\K[^\s"']{7,}[^\s"'.,;)\]}]""",
        _looks_like_secret,
        0.8,
        "access auth key login password secret token",
    ),
    Recognizer(
        "access_key", "AKIA", r"\bAKIA[A-Z0-9]{16}\b", bool, 0.8, "access aws key"
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _find_spans(texts: pa.Array, min_score: float) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    any_trigger = "|".join(f"(?:{recognizer.trigger})" for recognizer in RECOGNIZERS)
    row_indices = np.flatnonzero(pc.match_substring_regex(texts, any_trigger))
    candidates = texts.take(row_indices)
    strings = candidates.to_pylist()
    for recognizer in RECOGNIZERS:
        for i in np.flatnonzero(
            pc.match_substring_regex(candidates, recognizer.trigger)
        ):
            spans_by_row[row_indices[i]] += (
                s for s in recognizer.find(strings[i]) if s.score >= min_score
            )
    return [_drop_nested_spans(spans) for spans in spans_by_row]


def _drop_nested_spans(spans: list[Span]) -> list[Span]:
    """Stably sort spans by start and drop those inside an earlier span, except ``BASE_KINDS``."""
    retained, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind in BASE_KINDS or span.end > max_end:
            retained.append(span)
            max_end = max(max_end, span.end)
    return retained


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts += text[max_end : span.start], f"[{span.kind.upper()}]"
        max_end = max(max_end, span.end)
    return "".join([*parts, text[max_end:]])


def detect_personal_data(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Scan the full text and return spans scoring at least ``min_score`` as an array of structs.

    Spans are sorted by start, then in ``RECOGNIZERS`` order; spans of different kinds may overlap.
    Null or empty text produces an empty array.
    """
    return_type = "array<struct<kind: string, start: long, end: long, score: double>>"
    return apply_in_chunks(
        lambda texts: pa.array(_find_spans(texts, min_score), _SPANS_TYPE),
        return_type,
        text_or_empty(text),
    )


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each detected span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. All rows, other columns and null texts are preserved.
    Empty input produces empty output.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, _find_spans(texts, min_score), strict=True)
        masked_texts = (
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        )
        return pa.array(masked_texts, pa.string())

    masked = apply_in_chunks(mask_batch, "string", text_or_empty("text"))
    return docs.withColumn("text", coalesce(masked, "text"))
