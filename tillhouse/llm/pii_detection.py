"""Detect PII in text and normalise each mention to its entity's canonical value."""

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import regex

from tillhouse.llm.pii_names import (
    GIVEN_NAME_TO_GENDER,
    TITLE_TO_GENDER,
    UNKNOWN,
    infer_gender_from_family_name,
)


class Mention(NamedTuple):
    """A code point span `[start, end)` with its entity's `kind` and normalised `value`."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(spelling: str) -> str:
    return "".join(filter(str.isdigit, spelling))


def _parse_card_number(spelling: str) -> str | None:
    digits = _extract_digits(spelling)
    return digits if digits[0] in "23456" and luhn_remainder(digits) == 0 else None


def _parse_iban(spelling: str) -> str | None:
    iban = spelling.replace(" ", "").lower()
    return iban if len(iban) >= 15 and iban_remainder(iban) == 1 else None


def _parse_phone(spelling: str) -> str | None:
    """Normalise a phone number, dropping the optional country code of North American numbers."""
    digits = _extract_digits(spelling)
    if len(digits) == 11 and digits[0] == "1":
        return digits[1:]
    return "+" * spelling.startswith("+") + digits if 9 <= len(digits) <= 15 else None


def _parse_ip_address(spelling: str) -> str | None:
    try:
        return str(ipaddress.ip_address(spelling))
    except ValueError:
        return None


def _parse_secret(spelling: str) -> str | None:
    return spelling if any(map(str.isdigit, spelling)) or len(spelling) >= 20 else None


@dataclass(frozen=True)
class _Detector:
    """A regex rule: `body` matches the entity; `value` normalises it or returns None to reject it.

    `lead` is a required prefix that is not replaced. It and `body` must be RE2-compatible. `before`
    and `after` are negative lookarounds. A `grouped` entity is a short run of character groups, so
    a match may include adjacent groups; the checksum then determines its boundaries.
    """

    kind: str
    body: str
    value: Callable[[str], str | None]
    lead: str = ""
    before: str = r"[0-9A-Za-z]"
    after: str = r"[0-9A-Za-z]"
    grouped: bool = False


# An equals sign or a colon, optionally surrounded by spaces, quotes or markup.
_ASSIGNMENT = r"[^\w\n=:]{0,5}[=:][^\w\n]{0,5}"

# Ordered by precedence: when matches overlap, the earlier detector's match is kept.
_DETECTORS = (
    _Detector(
        "email",
        r"[\pL\pN_][\pL\pM\pN_.%+-]*@(?:[\pL\pM\pN-]+\.)+\pL{2,}",
        str.lower,
        before=r"[\pL\pM\pN_][.%+-]?",
        after=r"\pL",
    ),
    _Detector(
        "secret",
        r"[0-9A-Za-z_-]{16,}",
        str,
        lead=r"(?:AKIA|gh[pousr]_|xox[abp]-|sk_live_)",
    ),
    _Detector(
        "secret",
        r"[0-9A-Za-z][0-9A-Za-z_/+-]{7,}",
        _parse_secret,
        lead=rf"(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key){_ASSIGNMENT}",
    ),
    _Detector(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        _parse_iban,
        grouped=True,
    ),
    _Detector(
        "card",
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        _parse_card_number,
        before=r"[0-9A-Za-z+]|[0-9]\.",
        grouped=True,
    ),
    _Detector(
        "ssn",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        _extract_digits,
        before=r"[\w-]",
        after=r"\w|-[0-9]",
    ),
    _Detector(
        "ipv4",
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
        _parse_ip_address,
        before=r"[0-9A-Za-z]|[0-9]\.",
        after=r"[0-9A-Za-z]|\.[0-9]",
    ),
    _Detector(
        "ipv6",
        r"[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7}",
        _parse_ip_address,
        before=r"[0-9A-Za-z:]",
    ),
    _Detector(
        "phone",
        r"(?:\+?1[ .-]?)?"
        r"(?:\([0-9]{3}\)[^\w\n]{0,4}[0-9]{3}[ .-]|[0-9]{3}[ .-][0-9]{3}[.-])[0-9]{4}",
        _parse_phone,
    ),
    _Detector(
        "phone",
        r"\+[1-9][0-9]{0,2}(?:[ .-]?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){5,12}",
        _parse_phone,
    ),
)
_PATTERNS = [
    regex.compile(
        rf"(?<!{detector.before}){detector.lead}({detector.body})(?!{detector.after})"
    )
    for detector in _DETECTORS
]

_NAME = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}[\p{Ll}\pM]+(?:-\p{Lu}[\p{Ll}\pM]+)*"
_TITLE = "|".join(TITLE_TO_GENDER)
_GIVEN = "|".join(map(str.title, GIVEN_NAME_TO_GENDER))
_PERSON_HINT = rf"(?:(?:{_TITLE})\.?|{_GIVEN}) \p{{Lu}}"
_PERSON = regex.compile(
    rf"\b(?:(?<title>{_TITLE})\.?(?: (?:{_TITLE})\b\.?)*|(?<name>{_GIVEN})(?: \p{{Lu}}\.)?)"
    rf"(?: (?<name>{_NAME})\b){{1,3}}"
)
_CAPITALISED = regex.compile(rf"\b(?:{_NAME}|\p{{Lu}}{{3,}})\b")


def _make_pattern_finder(detector: _Detector, pattern: regex.Pattern):
    def find(text: str) -> Iterator[Mention]:
        for match in pattern.finditer(text, overlapped=detector.grouped):
            while match and not (value := detector.value(match[1])):
                last_space = text.rfind(" ", *match.span(1)) if detector.grouped else -1
                match = (
                    pattern.match(text, match.start(), last_space)
                    if last_space >= 0
                    else None
                )
            if match:
                yield Mention(*match.span(1), detector.kind, value)

    return find


def _find_names(text: str) -> Iterator[Mention]:
    """Find names that start with a title or known given name, and all mentions of their parts.

    Each part is a separate entity, so "Anna Weber" and a later "Weber" are replaced consistently.
    """
    name_to_kind: dict[str, str] = {}
    for match in _PERSON.finditer(text):
        *given_names, surname = (name.lower() for name in match.captures("name"))
        if surname in given_names:
            continue
        for name in given_names:
            gender = GIVEN_NAME_TO_GENDER.get(name) or TITLE_TO_GENDER.get(
                match["title"], UNKNOWN
            )
            name_to_kind.setdefault(name, f"given_name:{gender}")
        name_to_kind.setdefault(
            surname, f"family_name:{infer_gender_from_family_name(surname)}"
        )
    for match in _CAPITALISED.finditer(text) if name_to_kind else ():
        if kind := name_to_kind.get(match[0].lower()):
            yield Mention(*match.span(), kind, match[0].lower())


# Finders in precedence order, each keyed by an RE2 prefilter pattern with no false negatives.
FINDERS: dict[str, Callable[[str], Iterator[Mention]]] = {
    **{
        f"{d.lead}(?:{d.body})": _make_pattern_finder(d, p)
        for d, p in zip(_DETECTORS, _PATTERNS)
    },
    _PERSON_HINT: _find_names,
}


def find_mentions(text: str, finders=FINDERS.values()) -> list[Mention]:
    """Return the non-overlapping mentions in a text, sorted by position."""
    mentions, covered = [], bytearray(len(text))
    for finder in finders:
        for mention in finder(text):
            if not any(covered[mention.start : mention.end]):
                covered[mention.start : mention.end] = b"\1" * (
                    mention.end - mention.start
                )
                mentions.append(mention)
    return sorted(mentions)
