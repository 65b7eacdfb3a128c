"""Generate candidate PII spans with format and context features.

Generators are high-recall regexes whose matches may overlap those of other generators. Four also
have a strict validator, and a match that passes it is marked ``certain``. The patterns never
restart inside a run of characters they have failed on, so their cost is linear in the text length.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    flatten,
    forall,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from meeplemill.llm.expressions import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "birthdate", "secret")

# Context keywords that indicate a span's kind when they appear shortly before it: one pattern per
# kind, and one for numbers and codes that are not PII.
CUES = (
    "e-?mail|mail|write|contact|reach",
    "ip|ipv6|host|client|address|login|from",
    "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "tel|phone|call|mobile|cell|fax|whatsapp|telefon|téléphone|teléfono",
    "iban|account|bank|transfer|konto|compte|cuenta",
    "ssn|social security|tax id|insurance",
    "born|birth|birthday|dob|geboren|née?|nacid[oa]",
    "password|passwd|pwd|passwort|contraseña|secret|token|key|apikey|bearer|auth",
    "version|release|build|order|invoice|isbn|sku|ticket|ref|serial|item|commit|sha|md5|checksum",
)
# Units that mark the preceding number as an amount.
UNITS = "%|€|\\$|eur|usd|kg|km|bytes|points|people|items"

_CONTEXT_CHARS = 32
_MAX_MEASURED_LENGTH = 128
# Cheap prefilters: a text that does not match a generator's ``gate`` cannot match its pattern.
_CODE = r"[0-9]|[A-Z]{20}"
_AT = "@"
_BRACKET = r"[\[({]"
_ASSIGNMENT = "[=:]"


class CandidateGenerator(NamedTuple):
    """A regex for candidate spans of one kind, and the validator that marks a match ``certain``."""

    kind: str
    gate: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda value: lit(False)


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn sum of a short value's digits modulo 10; 0 for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    return aggregate(transform(digits, weight_digit), lit(0), operator.add) % 10


def _count_matches(value: Column, pattern: str) -> Column:
    return regexp_count(value, lit(pattern))


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    num_digits = _count_matches(value, "[0-9]")
    return (num_digits >= 13) & (num_digits <= 19) & (luhn_remainder(value) == 0)


def _is_phone(value: Column) -> Column:
    num_digits = _count_matches(value, "[0-9]")
    return (num_digits >= 9) & (num_digits <= 15)


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_MAILBOX = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++"
_SPELT_AT, _SPELT_DOT = (rf" ?[\[({{](?i:{word})[\])}}] ?" for word in ("at", "dot"))
GENERATORS = (
    CandidateGenerator(
        "email", _AT, rf"{_MAILBOX}@{_LABEL}++(?:\.{_LABEL}++)++", lambda _: lit(True)
    ),
    CandidateGenerator(
        "ip", _CODE, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address
    ),
    CandidateGenerator("card", _CODE, r"[0-9](?:[ -]?[0-9]){12,}+", _is_card),
    CandidateGenerator("phone", _CODE, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        _BRACKET,
        rf"{_MAILBOX}{_SPELT_AT}{_LABEL}++(?:(?:\.|{_SPELT_DOT}){_LABEL}++)++",
    ),
    CandidateGenerator(
        "ip",
        _ASSIGNMENT,
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
    ),
    CandidateGenerator(
        "card", _CODE, r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "phone", _CODE, r"(?<![\w(])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", _CODE, r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "ssn", _CODE, r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "birthdate",
        _CODE,
        r"(?<![\w.])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![0-9])",
    ),
    CandidateGenerator(
        "secret", _CODE, r"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|[A-Z]{20})[\w-]{20,}+"
    ),
    CandidateGenerator(
        "secret", _ASSIGNMENT, r"""(?<=[=:][ "']{0,2})[^\s"',;]{5,}[^\s"',;.]"""
    ),
)


def candidates(text: Column) -> Column:
    """Return all generators' matches: ``kind``, ``start``, ``end``, ``certain`` and ``features``.

    Offsets are zero-based, end-exclusive and measured in code points.
    """
    prefilters = sorted({generator.gate for generator in GENERATORS})

    def run_generators(full_text: Column, prefilter_hits: Column) -> Column:
        match_arrays = (
            when(
                prefilter_hits[prefilters.index(generator.gate)],
                _matches(full_text, i, generator),
            )
            for i, generator in enumerate(GENERATORS)
        )
        return flatten(F.filter(array(*match_arrays), isnotnull))

    def find_matches(full_text: Column) -> Column:
        return let(
            array(*map(full_text.rlike, prefilters)),
            lambda hits: run_generators(full_text, hits),
        )

    def to_candidate(match: Column) -> Column:
        fields = (
            match[name].alias(name) for name in ("kind", "start", "end", "certain")
        )
        return struct(*fields, _extract_features(match).alias("features"))

    return transform(let(text, find_matches), to_candidate)


def _matches(
    text: Column, generator_index: int, generator: CandidateGenerator
) -> Column:
    """Return one generator's matches, or null. Offsets are prefix sums of gap and match lengths."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                lit(generator.kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                generator.is_certain(values[i]).alias("certain"),
                lit(generator_index).alias("generator"),
                substring(values[i], 1, _MAX_MEASURED_LENGTH).alias("value"),
                substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            )

        end_deltas = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            let(end_deltas, lambda deltas: prefix_scan(deltas, operator.add)),
            build_match,
        )

    def split_and_locate(values: Column) -> Column:
        gaps_expr = split(text, generator.pattern)
        return when(
            size(values) > 0, let(gaps_expr, lambda gaps: locate_matches(values, gaps))
        )

    return let(regexp_extract_all(text, lit(generator.pattern), 0), split_and_locate)


def _extract_features(match: Column) -> Column:
    value = match.value
    before = match.before
    after = match.after
    char_classes = (
        "[0-9]",
        "[a-z]",
        "[A-Z]",
        "[g-zG-Z]",
        " ",
        r"\.",
        "-",
        ":",
        "[0-9]+",
        "[^A-Za-z0-9]",
    )
    format_features = [
        match.generator,
        length(value),
        *(_count_matches(value, char_class) for char_class in char_classes),
        size(array_distinct(split(value, ""))),
        luhn_remainder(value) == 0,
        value.rlike(r"^[(0+]"),
        value.rlike(r"^(?:AKIA|gh[pos]_|sk[-_]|xox[bp]-)"),
    ]
    context_features = [
        *(
            before.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")
            for keywords in CUES
        ),
        before.rlike(r"""[=:][ "']*\z"""),
        before.rlike(r"(?:[\p{L}0-9#/]|[0-9][ .,-])\z"),
        after.rlike(r"^(?:\p{L}|[ .,/-]?[0-9])"),
        after.rlike(rf"(?i)^ ?(?:{UNITS})"),
    ]
    return array(
        *(feature.cast("int") for feature in format_features + context_features)
    )
