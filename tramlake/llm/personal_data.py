"""Detection of email addresses, IP addresses, card numbers and phone numbers in a single text."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import regex

from tramlake.llm.expressions import LETTERS_AND_DIGITS

# Only attempt a match at the start of a run of local-part characters or where the previous match
# ended. Any later start would fail the same way, and trying them all takes quadratic time.
EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP_ADDRESS = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = regex.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")

PATTERN_KINDS = ("email", "ip", "card", "phone")


class Mention(NamedTuple):
    """A span of code points and the normalised ``entity`` it refers to."""

    kind: str
    start: int
    end: int
    entity: str


class MentionFinder:
    """Finds mentions of the ``PATTERN_KINDS`` and of ``protected`` phrases (kind ``name``)."""

    def __init__(self, protected: Sequence[str] = ()) -> None:
        alternation = "|".join(
            map(regex.escape, sorted(filter(None, protected), key=len)[::-1])
        )
        whole_word_pattern = (
            f"(?<![{LETTERS_AND_DIGITS}])(?:{alternation})(?![{LETTERS_AND_DIGITS}])"
        )
        self._names = (
            regex.compile(whole_word_pattern, regex.IGNORECASE) if alternation else None
        )

    def __call__(self, text: str) -> list[Mention]:
        """Return the leftmost matches, grouped by kind. Matches of different kinds may overlap.

        A match that fails validation is discarded, and its substrings are not retried.
        """
        detectors = [("email", EMAIL, str.lower)] if "@" in text else []
        if any(digit in text for digit in string.digits):
            detectors += [
                ("ip", IP_ADDRESS, _parse_ip_address),
                ("card", CARD, _parse_card_number),
            ]
            detectors += [("phone", PHONE, _parse_phone_number)]
        if self._names:
            detectors += [("name", self._names, str.lower)]
        return [
            Mention(kind, *match.span(), entity)
            for kind, pattern, parse_entity in detectors
            for match in pattern.finditer(text)
            if (entity := parse_entity(match[0]))
        ]


def _parse_ip_address(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _parse_card_number(match: str) -> str | None:
    digits = _extract_digits(match)
    if not 13 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )
    return digits if luhn_sum % 10 == 0 else None


def _parse_phone_number(match: str) -> str | None:
    digits = _extract_digits(match)
    return digits if 9 <= len(digits) <= 15 else None


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))
