"""Rule-based PII matching, candidate span generation and feature extraction.

All patterns run in linear time. Offsets are in code points, and end offsets are exclusive.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

RULE_BASED_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (
    *RULE_BASED_KINDS,
    "iban",
    "national_id",
    "birth_date",
    "secret",
    "name",
    "address",
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int

    def moved(self, offset: int) -> "Span":
        return Span(self.kind, self.start + offset, self.end + offset)


_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")

_AT_PATTERN = r"\s?(?:@|[\[({]\s?at\s?[\])}])\s?"
_DOT_PATTERN = r"(?:\.|\s?[\[({]\s?dot\s?[\])}]\s?|\sdot\s)"
_AREA_CODE_PATTERN = r"(?:\+[0-9]{1,3} )?\(?[0-9]{2,5}\)?"
_CAPITALIZED_PATTERN = r"[A-ZÀ-Þ][a-zß-ÿ]{1,20}"
_NAME_PREFIX_PATTERN = (
    r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?|Dear|[Nn]ame is|[Nn]ame:)\.? "
)
_STREET_PATTERN = r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard)\b"

# Any line with a rule-based match or candidate matches this pattern, so other lines can be skipped.
PREFILTER_PATTERN = (
    rf"[0-9@=:]|(?i:[\[({{]\s?at|\sdot\s)|{_NAME_PREFIX_PATTERN}[A-ZÀ-Þ]"
)

# The candidate is the pattern's capture group, or the whole match if it has none. Overlaps and
# false positives are intentional.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in (
        (
            "email",
            rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT_PATTERN}[\w-]{{1,63}}+(?:{_DOT_PATTERN}[\w-]++)+",
        ),
        ("email", r"(?i)(?<![\w.])[\w.]{1,64}+ at [\w-]{1,63}+(?: dot [\w-]++)+"),
        ("ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"),
        ("card", r"(?<!\w)[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?!\w)"),
        ("card", r"(?<!\w)[0-9]{13,19}(?!\w)"),
        (
            "phone",
            rf"(?<![\w+]){_AREA_CODE_PATTERN}[ ./-][0-9]{{3,4}}[ .-]?[0-9]{{3,4}}\b",
        ),
        ("phone", r"(?<!\w)0[0-9](?:[ .][0-9]{2}){4}(?!\w)"),
        (
            "iban",
            r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        ),
        ("national_id", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
        ("birth_date", r"(?<![\w.])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?!\.?\w)"),
        ("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+"),
        ("secret", r"""[=:] ?["']?([^\s"']{6,})"""),
        (
            "name",
            rf"(?<!\w){_NAME_PREFIX_PATTERN}({_CAPITALIZED_PATTERN}(?: {_CAPITALIZED_PATTERN})?)",
        ),
        (
            "address",
            rf"(?<!\w)[0-9]{{1,5}}(?: {_CAPITALIZED_PATTERN}){{1,3}} {_STREET_PATTERN}",
        ),
    )
]

# Keywords that typically precede each kind of PII, or a non-PII number ("harmless").
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write"),
    "ip": ("ip", "host", "client", "server"),
    "card": ("card", "visa", "mastercard", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "security", "taxpayer", "passport"),
    "birth_date": (
        "born",
        "birth",
        "dob",
        "birthday",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": (
        "token",
        "password",
        "secret",
        "key",
        "bearer",
        "passwd",
        "pwd",
        "passwort",
    ),
    "harmless": (
        "order",
        "invoice",
        "version",
        "commit",
        "isbn",
        "serial",
        "checksum",
        "updated",
    ),
}

_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 4
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_API_KEY_PREFIXES = ("AKIA", "ghp_", "sk-", "sk_", "xox", "AIza")


def extract_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if its check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching the domain and scanning backwards.

    Searching for the local part first can take quadratic time.
    """
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        cursor = domain.start() + 1
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, cursor)


def sure_spans(text: str) -> Iterator[Span]:
    """Yield each rule-based kind's leftmost non-overlapping matches, dropping invalid ones."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, lambda value: _is_card(extract_digits(value))),
        ("phone", _PHONE_PATTERN, lambda value: 9 <= len(extract_digits(value)) <= 15),
    ):
        yield from (
            Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
        )


def candidates(text: str) -> list[Span]:
    """Return the sorted, distinct spans matched by any candidate pattern."""
    return sorted(
        {
            Span(kind, *match.span(pattern.groups))
            for kind, pattern in _CANDIDATE_PATTERNS
            for match in pattern.finditer(text)
        }
    )


def features(text: str, span: Span) -> bytes:
    """Encode a candidate's format and context features as one byte each, capped at 255."""
    value = text[span.start : span.end]
    digits = extract_digits(value)
    compact = value.replace(" ", "")
    left_context = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    nearest_words = _WORD_PATTERN.findall(left_context.lower())[
        : -_CONTEXT_WORDS - 1 : -1
    ]

    def keyword_distance(kind: str) -> int:
        distances = (
            n
            for n, word in enumerate(nearest_words)
            if word in CONTEXT_KEYWORDS.get(kind, ())
        )
        return next(distances, _CONTEXT_WORDS)

    def to_percent(count: int) -> int:
        return 100 * count // len(value)

    feature_vector = (
        *(span.kind == kind for kind in PII_KINDS),
        len(value),
        len(digits),
        len(set(value)),
        to_percent(len(digits)),
        to_percent(sum(map(str.isupper, value))),
        to_percent(sum(map(str.islower, value))),
        *(value.count(char) for char in " .-/:(+"),
        _is_card(digits),
        span.kind == "iban" and iban_remainder(compact) == 1,
        value.startswith("0"),
        value.startswith(_API_KEY_PREFIXES),
        "::" in value,
        keyword_distance(span.kind),
        keyword_distance("harmless"),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        left_context.rstrip(" .-)")[-1:].isdigit(),
    )
    return bytes(min(feature, 255) for feature in feature_vector)
