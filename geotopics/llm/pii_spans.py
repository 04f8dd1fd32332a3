"""Find strict and candidate PII spans in a single text, and extract their features.

A span is a (kind, start, end) tuple with code point offsets and an exclusive end. Every pattern runs in linear time.
"""

import ipaddress
import re
from collections.abc import Iterator

Span = tuple[str, int, int]

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "national_id", "iban", "secret")

# Cue words that often precede each kind of PII, and those that precede non-PII numbers and codes.
CUES = {
    "email": ("email", "mail", "write", "contact"),
    "ip": ("ip", "address", "host", "client", "login"),
    "card": ("card", "visa", "amex", "credit", "karte", "carte", "tarjeta"),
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
    "national_id": ("ssn", "social", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": ("password", "passwd", "pwd", "token", "secret", "key", "bearer"),
}
HARMLESS_CUES = (
    "order",
    "invoice",
    "ref",
    "sku",
    "isbn",
    "serial",
    "version",
    "build",
    "commit",
    "checksum",
    "total",
)
# Access key prefixes of some well-known services.
_KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk-", "xoxb-")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AFTER_GAP = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGITS = re.compile(r"[0-9]+")
_NUMBER_RUN = re.compile(r"[0-9]++(?:[ ./()-]{1,3}+[0-9]++)*+")
# Prefilter: every loose email match contains one of these, so texts without any can skip the search.
_MAIL_HINT = re.compile(r"@|[\[({]at[\])}]| at ", re.IGNORECASE)
_LOOSE_EMAIL = re.compile(
    r"(?<![\w.%+-])[\w.%+-]++(?: ?(?:@|[\[({]at[\])}]) ?| at )[\w-]++(?:(?:\.| ?[\[({]dot[\])}] ?| dot )[\w-]++)++",
    re.IGNORECASE,
)
_IPV6 = re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
_IBAN = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
_LONG_TOKEN = re.compile(r"[A-Za-z0-9_-]{16,}")
_ASSIGNED = re.compile(r"""[=:] ?["']?([^\s"',;]{6,})""")
_LETTERS = re.compile(r"[^\W\d_]+")
_SHAPES = re.compile(r"[a-z]+|[A-Z]+|[0-9]+")
# Formats defined by a numbering plan: North American and French phone numbers, and social security numbers.
_LAYOUTS = {
    "phone": re.compile(
        r"(\+?1[ .-])?(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|(0|\+33 )[1-9]([ .]\d{2}){4}"
    ),
    "national_id": re.compile(r"(?!000|666|9)\d{3}[ -]\d{2}[ -]\d{4}"),
}

_DIGIT_COUNTS = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "national_id": range(9, 10),
}
_MAX_GROUPS = 7
_CONTEXT = 32


def find_strict_spans(text: str) -> list[Span]:
    """Return the spans identified as PII by format alone, sorted by kind and then start.

    Each kind uses its leftmost non-overlapping matches. A match that fails validation is dropped,
    and its substrings are not retried.
    """
    spans = list(_find_email_spans(text)) if "@" in text else []
    if _DIGITS.search(text):
        spans += [
            ("ip", *match.span()) for match in _IP.finditer(text) if _is_ipv4(match[0])
        ]
        spans += [
            ("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card(match[0], 16)
        ]
        spans += [
            ("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ]
    return spans


def candidate_spans(text: str) -> list[Span]:
    """Return all candidate PII spans. Candidates may overlap, and the same range may appear under several kinds."""
    spans = {
        ("secret", *match.span())
        for match in _LONG_TOKEN.finditer(text)
        if not _is_lower_or_title_case_word(match[0])
    }
    spans |= {("secret", *match.span(1)) for match in _ASSIGNED.finditer(text)}
    if _MAIL_HINT.search(text):
        spans |= {("email", *match.span()) for match in _LOOSE_EMAIL.finditer(text)}
    if ":" in text:
        spans |= {("ip", *match.span()) for match in _IPV6.finditer(text)}
    if _DIGITS.search(text):
        spans |= {("iban", *match.span()) for match in _IBAN.finditer(text)}
        spans.update(_find_number_spans(text))
    return sorted(spans)


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from the span's kind, format and surrounding context."""
    kind, start, end = span
    value = text[start:end]
    before = text[max(start - _CONTEXT, 0) : start].lower()
    after = text[end : end + _CONTEXT]
    group_lengths = [len(group) for group in _DIGITS.findall(value)] or [0]
    digits = _extract_digits(value)
    preceding_words = _LETTERS.findall(before)[::-1]

    def score_cue_proximity(cues: tuple[str, ...]) -> float:
        return next(
            (
                1 / distance
                for distance, word in enumerate(preceding_words, 1)
                if word in cues
            ),
            0,
        )

    format_features = [
        *(kind == other for other in KINDS),
        _passes_validation(kind, value),
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        len(_SHAPES.findall(value)),
        int(digits[:1] or -1),
        *(
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            min(group_lengths),
            max(group_lengths),
        ),
        *map(value.count, " .-/:+_"),
        value.count("(") + value.count("["),
        value.count("(") != value.count(")"),
    ]
    context_features = [
        score_cue_proximity(CUES[kind]),
        score_cue_proximity(HARMLESS_CUES),
        before.rstrip(" \"'").endswith(("=", ":")),
        before[-1:].isalnum() or after[:1].isalnum(),
        before.endswith((".", "-", "/", "+", "("))
        or (after[:1] in ".-/" and after[1:2].isalnum()),
        before.rstrip(" ./()-")[-1:].isdigit(),
        after.lstrip(" ./()-")[:1].isdigit(),
    ]
    return list(map(float, format_features + context_features))


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid number."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 checksum of an IBAN without spaces, which is 1 if it is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans, matching only at the previous match's end or a token boundary to avoid rescanning long words."""
    offset = 0
    while match := _EMAIL.match(text, offset) or _EMAIL_AFTER_GAP.search(text, offset):
        yield "email", *match.span()
        offset = match.end()


def _find_number_spans(text: str) -> Iterator[Span]:
    """Yield each sequence of adjacent digit groups as a candidate for every kind that allows its digit count."""
    for run in _NUMBER_RUN.finditer(text):
        groups = [group.span() for group in _DIGITS.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            span_start, num_digits = start - text.endswith(("+", "("), 0, start), 0
            for num_groups, (group_start, end) in enumerate(
                groups[i : i + _MAX_GROUPS], 1
            ):
                num_digits += end - group_start
                yield from (
                    (kind, span_start, end)
                    for kind, valid_counts in _DIGIT_COUNTS.items()
                    if num_digits in valid_counts
                )
                if (
                    num_groups == 4
                    and num_digits <= 12
                    and text.count(".", start, end) == end - start - num_digits == 3
                ):
                    yield "ip", start, end


def _passes_validation(kind: str, value: str) -> bool:
    if kind == "email":
        return bool(re.search(r"\W[A-Za-z]{2,4}$", value[-5:]))
    if kind == "ip":
        return _is_ipv6(value) if ":" in value else _is_ipv4(value)
    if kind == "card":
        return _is_card(value, 13)
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "secret":
        return value.startswith(_KEY_PREFIXES)
    return bool(_LAYOUTS[kind].fullmatch(value))


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_card(value: str, min_digits: int) -> bool:
    return (
        min_digits <= len(digits := _extract_digits(value)) <= 19
        and luhn_remainder(digits) == 0
    )


def _is_ipv4(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def _is_lower_or_title_case_word(token: str) -> bool:
    return token.isalpha() and token[1:].islower()
