"""Generate candidate PII spans and extract their format and context features."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")
_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 3

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write"),
    "ip": ("ip", "host", "server", "client"),
    "card": ("card", "credit", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "call",
        "tel",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social", "taxpayer"),
    "secret": ("token", "password", "secret", "key", "bearer", "passwort"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "version",
    "isbn",
    "serial",
    "tracking",
    "commit",
    "checksum",
    "total",
    "date",
)


class Candidate(NamedTuple):
    """A span with code point offsets. ``certain`` spans match a strict format and are redacted without scoring."""

    kind: str
    start: int
    end: int
    certain: bool = False


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(value: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


def _is_long_card_number(value: str) -> bool:
    return 16 <= len(_extract_digits(value)) <= 19 and passes_luhn(value)


def iban_remainder(value: str) -> int:
    """Return the ISO 7064 mod-97 remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ipv4_address(value: str) -> bool:
    if ":" in value:
        return value.count("::") == 1 or value.count(":") == 7
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": lambda value: bool(
        re.search(r"(?:\.|dot\W*)[^\W\d_]{2,}$", value, re.IGNORECASE)
    ),
    "ip": _is_ipv4_address,
    "card": passes_luhn,
    "phone": lambda value: 8 <= len(_extract_digits(value)) <= 15,
    "iban": lambda value: iban_remainder(value) == 1,
    "national_id": lambda value: not re.match(r"000|666|9|....00|.{7}0000", value),
    "secret": lambda value: bool(_extract_digits(value)) and not value.isdigit(),
}

_EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_STRICT_NUMBER_RULES = {
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ipv4_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_long_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _VALIDATORS["phone"]),
}


def _find_strict_emails(text: str) -> Iterator[Candidate]:
    """Yield leftmost email matches. Expanding from the ``@`` guarantees linear time, unlike a plain regex search."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Candidate("email", start, domain.end(), certain=True)


def _find_strict_numbers(text: str) -> Iterator[Candidate]:
    for kind, (pattern, is_valid) in _STRICT_NUMBER_RULES.items():
        yield from (
            Candidate(kind, *match.span(), certain=True)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _make_loose_matcher(
    kind: str, pattern: str
) -> Callable[[str], Iterator[Candidate]]:
    """Build a matcher that yields a candidate for each match, or for its capture group if the pattern has one."""
    compiled = re.compile(pattern)
    return lambda text: (
        Candidate(kind, *match.span(compiled.groups))
        for match in compiled.finditer(text)
    )


_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i)(?:password|passwort|secret|token|key)["']? ?[:=] ?["']?"""
)

# Candidate generators, keyed by a cheap prefilter regex that a text must match to contain any of their candidates.
_CANDIDATE_GENERATORS = {
    "@": (
        _find_strict_emails,
        _make_loose_matcher(
            "email", r"(?<![\w.%+-])[\w.%+-]{1,64}+@[\w-]{1,63}(?:\.[\w-]{1,63}){0,8}"
        ),
    ),
    rf"(?i){_AT}": (
        _make_loose_matcher(
            "email",
            rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]++(?:{_DOT}[\w-]++){{1,8}}",
        ),
    ),
    "[0-9]": (
        _find_strict_numbers,
        _make_loose_matcher("ip", r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"),
        _make_loose_matcher(
            "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
        ),
        _make_loose_matcher(
            "card",
            r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4,6}){2,3})(?![0-9])",
        ),
        _make_loose_matcher(
            "phone",
            r"(?<![\w+])\+?\(?[0-9]{1,4}\)?(?:[ ./-]?\(?[0-9]{2,4}\)?){1,4}[ .-]?[0-9]{2,4}(?![0-9])",
        ),
        _make_loose_matcher(
            "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
        ),
        _make_loose_matcher(
            "national_id", r"(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])"
        ),
        _make_loose_matcher(
            "secret", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+"
        ),
    ),
    _SECRET_ASSIGNMENT_PATTERN: (
        _make_loose_matcher(
            "secret", _SECRET_ASSIGNMENT_PATTERN + r"""([^\s"']{6,}+)"""
        ),
    ),
}


def generate_candidates(texts: pa.Array) -> Iterator[tuple[int, str, list[Candidate]]]:
    """Yield ``(row_index, text, candidates)`` for each text that has candidates. Candidates may overlap."""
    prefilter_mask = np.array(
        [
            pc.match_substring_regex(texts, prefilter).to_numpy(zero_copy_only=False)
            for prefilter in _CANDIDATE_GENERATORS
        ]
    )
    for row_index in np.flatnonzero(prefilter_mask.any(axis=0)):
        text = texts[row_index].as_py()
        generator_groups = (
            group
            for group, matched in zip(
                _CANDIDATE_GENERATORS.values(), prefilter_mask[:, row_index]
            )
            if matched
        )
        if candidates := sorted(
            {
                candidate
                for group in generator_groups
                for generate in group
                for candidate in generate(text)
            }
        ):
            yield int(row_index), text, candidates


def extract_features(text: str, candidate: Candidate) -> list[float]:
    """Return a candidate's feature vector: its one-hot encoded kind, format features and context features."""
    kind, start, end, _ = candidate
    value = text[start:end]
    left_context = text[max(0, start - _CONTEXT_CHARS) : start]
    right_context = text[end : end + 2]
    group_lengths = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    char_frequencies = [count / len(value) for count in Counter(value).values()]
    context_words = set(
        re.findall(r"[^\W\d_]+", left_context.lower())[-_CONTEXT_WORDS:]
    )
    format_features = [
        _VALIDATORS[kind](value),
        len(value),
        len(_extract_digits(value)),
        sum(map(str.isalpha, value)) / len(value),
        sum(map(str.isupper, value)) / len(value),
        -sum(frequency * log2(frequency) for frequency in char_frequencies),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        value[0] == "0",
        *(value.count(char) for char in "+(-. :_"),
    ]
    context_features = [
        bool(context_words.intersection(CONTEXT_KEYWORDS[kind])),
        bool(context_words.intersection(NON_PII_KEYWORDS)),
        bool(re.search(r"""[:=] ?["']?$""", left_context)),
        bool(
            re.search(r"(?:\w|[0-9][.,/-])$", left_context)
            or re.match(r"\w|[.,/-][0-9]", right_context)
        ),
    ]
    return [
        float(feature)
        for feature in (
            *(kind == pii_kind for pii_kind in PII_KINDS),
            *format_features,
            *context_features,
        )
    ]
