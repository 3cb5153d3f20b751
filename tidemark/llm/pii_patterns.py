"""Regex detection of fixed-format PII: emails, IPv4 addresses, payment cards and international phone numbers."""

import re
from collections.abc import Iterator


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each kind to (prefilter characters, regex, validator); a match needs at least one prefilter character. A regex
# that fails at the start of a character run fails throughout it, so the second alternatives consume the whole run.
# Retrying at every position would take quadratic time.
_DETECTORS = {
    "email": (
        "@",
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": (
        "0123456789",
        re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]+)|[0-9]+"),
        _is_ip_address,
    ),
    "card": ("0123456789", re.compile(r"([0-9](?:[ -]?[0-9])++)"), _is_card_number),
    "phone": (
        "+",
        re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_DETECTORS)


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each kind's leftmost non-overlapping matches, skipping any that fail validation."""
    for kind, (prefilter_chars, pattern, is_valid) in _DETECTORS.items():
        if any(char in text for char in prefilter_chars):
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if match[1] and is_valid(match[1])
            )
