"""PII detection patterns: strict regexes, high-recall candidate regexes, and feature extraction for candidates.

Lookbehinds and possessive quantifiers in the strict patterns do not change what they match. They prevent quadratic
backtracking and regex engine stack overflows on long runs of digits or letters.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby, starmap

from pyspark.sql import Column
from pyspark.sql import functions as F

from assaylens.llm.spans import find_matches

KINDS = ("email", "ip", "card", "phone", "national_id", "iban")

# Context keywords that tend to precede each kind of PII (CUES) or numeric false positives (NEGATIVE_CUES).
CUES = {
    "email": ("email", "e-mail", "mail", "write to", "courriel", "correo"),
    "ip": ("ip", "host", "client", "server", "login from"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "taxpayer", "national id"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}
NEGATIVE_CUES = (
    "order",
    "invoice",
    "version",
    "build",
    "isbn",
    "serial",
    "part",
    "tracking",
    "section",
    "total",
    "sku",
)


def digit_count(value: Column) -> Column:
    """Count the digits in a string."""
    return F.length(_digits(value))


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn checksum of a string's digits modulo 10, which is 0 for a valid card number."""
    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    terms = F.transform(reversed_digits, lambda digit, index: digit * (1 + index % 2))
    return (
        F.aggregate(
            terms,
            F.lit(0),
            lambda acc, term: acc + F.when(term > 9, term - 9).otherwise(term),
        )
        % 10
    )


def iban_remainder(value: Column) -> Column:
    """Return the mod-97 checksum after moving the first four characters to the end. It is 1 for a valid IBAN."""
    characters = F.regexp_extract_all(
        F.concat(F.substr(value, F.lit(5)), value.substr(1, 4)), F.lit("[0-9A-Z]"), 0
    )
    numbers = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    return digit_count(value).between(12, 19) & (luhn_remainder(value) == 0)


def _is_ipv4(value: Column) -> Column:
    octets = F.regexp_extract_all(value, F.lit("[0-9]+"), 0)
    return F.forall(
        octets, lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$")
    )


def _is_ipv6(value: Column) -> Column:
    return value.rlike(
        "^(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|[23fF][0-9a-fA-F]{3}(?=:).*::.+)$"
    )


@dataclass(frozen=True)
class SpanPattern:
    """A regex for one kind of PII, with a ``check`` that validates each match.

    ``hint`` is a prefilter regex: texts that do not match it cannot match ``pattern`` and are skipped.
    """

    kind: str
    hint: str
    pattern: str
    check: Callable[[Column], Column]


_DIGIT = "[0-9]"
_LOCAL = "[A-Za-z0-9._%+-]"
_AT = r"(?:@| ?[\[(](?:at|AT)[\])] ?| (?:at|AT) )"
_DOT = r"(?:\.| ?[\[(](?:dot|DOT|\.)[\])] ?| (?:dot|DOT) )"
_OPEN = "(?<![A-Za-z0-9])"
_CLOSE = "(?![A-Za-z0-9])"

# Strict patterns. A match that passes validation is always treated as PII.
BASE_PATTERNS = (
    SpanPattern(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    SpanPattern(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4
    ),
    SpanPattern("card", _DIGIT, r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    SpanPattern(
        "phone",
        _DIGIT,
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: digit_count(value).between(9, 15),
    ),
)

# High-recall patterns. Matches overlap, and many are false positives such as dates, amounts, versions or order numbers.
CANDIDATE_PATTERNS = (
    SpanPattern(
        "email",
        r"[@\[(]| dot | DOT ",
        rf"(?<!{_LOCAL}){_LOCAL}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        lambda value: value.rlike("[^A-Za-z0-9-][A-Za-z]{2,6}$"),
    ),
    SpanPattern(
        "ip",
        ":",
        rf"{_OPEN}[0-9a-fA-F]{{1,4}}(?:::?[0-9a-fA-F]{{1,4}}){{1,7}}{_CLOSE}",
        _is_ipv6,
    ),
    SpanPattern(
        "ip",
        _DIGIT,
        rf"{_OPEN}[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}{_CLOSE}",
        _is_ipv4,
    ),
    SpanPattern(
        "card", _DIGIT, rf"{_OPEN}[0-9]{{4}}(?:[ .-]?[0-9]{{4}}){{3}}{_CLOSE}", _is_card
    ),
    SpanPattern(
        "card",
        _DIGIT,
        rf"{_OPEN}[0-9]{{4}}[ .-]?[0-9]{{6}}[ .-]?[0-9]{{5}}{_CLOSE}",
        _is_card,
    ),
    SpanPattern(
        "phone",
        _DIGIT,
        rf"{_OPEN}[+(]?[0-9](?:[ ().-]{{0,2}}[0-9]){{6,14}}{_CLOSE}",
        lambda value: digit_count(value).between(9, 15),
    ),
    SpanPattern(
        "phone",
        _DIGIT,
        rf"{_OPEN}(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}{_CLOSE}",
        lambda value: value.rlike(r"^\(?[2-9]"),
    ),
    SpanPattern(
        "national_id",
        _DIGIT,
        rf"{_OPEN}[0-9]{{3}}([ -]?)[0-9]{{2}}\1[0-9]{{4}}{_CLOSE}",
        lambda value: ~_digits(value).rlike("^(?:000|666|9|...00)|0000$"),
    ),
    SpanPattern(
        "iban",
        _DIGIT,
        rf"{_OPEN}[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[0-9]{{1,3}})?{_CLOSE}",
        lambda value: iban_remainder(value) == 1,
    ),
)


def find_candidates(text_col: str, patterns: Sequence[SpanPattern]) -> Column:
    """Return the matches of all patterns, each with a ``kind`` index into ``KINDS`` and a ``well_formed`` flag."""

    def match_pattern(span_pattern: SpanPattern) -> Column:
        kind = F.lit(KINDS.index(span_pattern.kind))
        return F.transform(
            find_matches(text_col, span_pattern.pattern),
            lambda match: match.withField("kind", kind).withField(
                "well_formed", span_pattern.check(match.value)
            ),
        )

    def match_with_prefilter(hint: str, hint_patterns: Iterable[SpanPattern]) -> Column:
        return F.when(
            F.col(text_col).rlike(hint), F.concat(*map(match_pattern, hint_patterns))
        ).otherwise(F.array())

    return F.concat(
        *starmap(
            match_with_prefilter,
            groupby(patterns, lambda span_pattern: span_pattern.hint),
        )
    )


def extract_features(candidate: Column) -> Column:
    """Encode the format and context of a match from :func:`find_candidates` as an array of small integers."""
    value = candidate.value
    left_context = F.lower(candidate.before)
    kind_flags = [candidate.kind == index for index in range(len(KINDS))]
    count_patterns = (
        "[0-9]",
        "[A-Za-z]",
        "[0-9]+",
        " ",
        "-",
        r"\.",
        ":",
        r"[\[(]",
        "@",
        "(?i)dot",
    )
    format_features = [
        candidate.well_formed,
        F.length(value),
        *[F.regexp_count(value, F.lit(pattern)) for pattern in count_patterns],
        *[
            F.length(F.regexp_extract(text, "[0-9]+", 0))
            for text in (value, F.reverse(value))
        ],
        *[value.rlike(prefix) for prefix in (r"^\+", "^0", "^(?:19|20)", "^[3-6]")],
    ]
    cue_flags = [left_context.rlike(_cue_pattern(CUES[kind])) for kind in KINDS]
    context_features = [
        F.array(*cue_flags)[candidate.kind],
        F.array_contains(F.array(*cue_flags), True),
        left_context.rlike(_cue_pattern(NEGATIVE_CUES)),
        left_context.rlike(r"[0-9][.:-]\z") | candidate.after.rlike("^[.:-][0-9]"),
        left_context.rlike(r"[0-9] \z") | candidate.after.rlike("^ [0-9]"),
    ]
    features = F.array(
        *[
            feature.cast("int")
            for feature in (*kind_flags, *format_features, *context_features)
        ]
    )
    return F.transform(features, lambda feature: F.least(feature, F.lit(63)))


def _cue_pattern(cues: Sequence[str]) -> str:
    """Build a regex that matches any cue as a whole word, with no digits between it and the end of the string."""
    return rf"\b(?:{'|'.join(cues)})\b[^0-9]*\z"
