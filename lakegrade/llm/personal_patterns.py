"""Match standard PII formats with regex patterns, and generate alternative formats for data augmentation."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Lookbehinds anchor matches to the start of a run of their leading characters: same matches, but in linear time.
_NEXT_EMAIL = re.compile(rf"(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Every pattern needs one of these characters.
PII_PREFILTER_PATTERN = "[0-9@]"


class Span(NamedTuple):
    """A code point range `[start, end)` containing PII of type `PII_KINDS[kind]`."""

    kind: int
    start: int
    end: int


def find_pattern_spans(text: str, check_cards: bool = True) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by kind and then start.

    IP octets must be at most 255. A card needs 13 to 19 digits and, with `check_cards`, a valid Luhn check digit.
    A phone number needs 9 to 15 digits. An invalid match is dropped, and its substrings are not retried.
    """
    cards = (
        match
        for match in _CARD.finditer(text)
        if 13 <= len(extract_digits(match[0])) <= 19
    )
    matches_by_kind = (
        _find_emails(text),
        (
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        (
            match
            for match in cards
            if not check_cards or _passes_luhn(extract_digits(match[0]))
        ),
        (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(extract_digits(match[0])) <= 15
        ),
    )
    return [
        Span(kind, *match.span())
        for kind, matches in enumerate(matches_by_kind)
        for match in matches
    ]


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return re.sub("[^0-9]+", "", text)


def is_plausible(kind: int, value: str) -> bool:
    """Check whether `value` meets the minimum requirements of its PII kind, regardless of format."""
    match PII_KINDS[kind]:
        case "email":
            return bool(
                re.search(r"\w\W{0,2}(@|[\[({]at[\])}])\W{0,2}\w", value, re.IGNORECASE)
            )
        case _ if any(map(str.isalpha, value)):
            return False
        case "ip":
            return len(octets := re.findall("[0-9]+", value)) == 4 and all(
                map(_is_octet, octets)
            )
        case "card":
            return 13 <= len(extract_digits(value)) <= 19
    return 9 <= len(extract_digits(value)) <= 15


def randomize_format(kind: int, value: str, rng: Random) -> str:
    """Return a random regional or obfuscated variant of `value`. Names in emails may also be randomized."""
    digits = extract_digits(value)
    match PII_KINDS[kind]:
        case "email":
            synthetic_email = re.sub("[A-Za-z0-9]+", lambda _: _random_name(rng), value)
            local_part, _, domain = rng.choice(
                [value, synthetic_email, synthetic_email]
            ).partition("@")
            local_part = rng.choice([local_part, local_part, local_part.split(".")[0]])
            domain = rng.choice([domain, ".".join(domain.split(".")[-2:])])
            at_sign = rng.choice(["@", "@", " @ ", "[at]", "(at)", " [at] "])
            return (
                local_part
                + at_sign
                + domain.replace(".", rng.choice([".", ".", "[.]"]))
            )
        case "ip":
            return value.replace(".", rng.choice([".", "[.]", "(.)"]))
        case "card":
            return rng.choice(" -.").join(re.findall(".{1,4}", digits))
    template = rng.choice(
        [
            "({}) {}-{}",
            "{}-{}-{}",
            "{}.{}.{}",
            "{} {} {}",
            "+{3} {0} {1} {2}",
            "+{3}{0}{1}{2}",
        ]
    )
    return template.format(digits[-10:-7], digits[-7:-4], digits[-4:], digits[:2])


def _random_name(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position):
        yield match
        position = match.end()


def _is_octet(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits[-3:]) <= 255


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
