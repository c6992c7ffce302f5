"""Generate keyed, format-preserving surrogates for PII entities."""

import hmac
import ipaddress
import re
import string
import unicodedata
from random import Random

from tillhouse.llm.pii_detection import iban_remainder, luhn_remainder
from tillhouse.llm.pii_names import detect_script

# From this attempt on, synthesise names and lengthen free-form values so candidates never run out.
_WIDEN_FROM_ATTEMPT = 4


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a candidate surrogate that cannot be linked to `value` without the key."""
    rng = Random(hmac.digest(key, f"{kind}\0{value}\0{attempt}".encode(), "sha256"))
    extra_length = (attempt // _WIDEN_FROM_ATTEMPT).bit_length()
    match kind.split(":"):
        case ["email"]:
            address, _, tld = value.rpartition(".")
            return f"{_scramble(rng, 'a' * extra_length + address)}.{tld}"
        case ["phone"]:
            prefix = _dialling_prefix(value)
            return (
                prefix
                + rng.choice("23456789")
                + _scramble(rng, value[len(prefix) + 1 :])
            )
        case ["card"]:
            body = value[0] + _scramble(rng, value[1:-1])
            return body + str(-luhn_remainder(body + "0") % 10)
        case ["iban"]:
            country = value[:2]
            account = _scramble(rng, value[4:])
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case ["ssn"]:
            area, group, serial = (
                rng.randint(1, max_value) for max_value in (665, 99, 9999)
            )
            return f"{area:03}{group:02}{serial:04}"
        case ["ipv4"]:
            return ".".join(
                str(_generate_octet(rng, 0 if extra_length else len(o)))
                for o in value.split(".")
            )
        case ["ipv6"]:
            return str(
                ipaddress.IPv6Address(int(value[:4], 16) << 112 | rng.getrandbits(112))
            )
        case ["secret"]:
            return _generate_secret(rng, value + "0" * extra_length)
        case [role, gender]:
            return _generate_name(
                rng, value, role == "given_name", gender, extra_length
            )
    raise ValueError(f"Unknown kind of entity: {kind}")


def format_surrogate(kind: str, original: str, surrogate: str) -> str:
    """Format a surrogate to match the separators and letter case of the original mention."""
    if kind in ("phone", "card", "ssn", "iban"):
        chars = [char for char in surrogate.upper() if char.isalnum()]
        reversed_chars = (
            chars.pop() if old.isalnum() and chars else old for old in original[::-1]
        )
        return "".join(reversed_chars)[::-1]
    if kind == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    return surrogate[0].upper() + surrogate[1:] if original[0].isupper() else surrogate


def _dialling_prefix(number: str) -> str:
    """Return the country prefix (`+1`, `+7` or `+` and two digits) or trunk prefix `0`, if any."""
    return re.match(r"\+[17]|\+..|0?", number)[0]


def _generate_octet(rng: Random, n_digits: int) -> int:
    return rng.randint(*{1: (1, 9), 2: (10, 99), 3: (100, 254)}.get(n_digits, (1, 254)))


def _generate_secret(rng: Random, value: str) -> str:
    for alphabet in ("0123456789abcdef", "0123456789ABCDEF"):
        if set(value) <= set(alphabet) and not value.isdigit():
            return "".join(rng.choices(alphabet, k=len(value)))
    return _scramble(rng, value)


def _generate_name(
    rng: Random, name: str, is_given: bool, gender: str, extra_length: int
) -> str:
    if not (script := detect_script(name)):
        return _scramble(rng, name + name[-1] * extra_length)
    name_pool = (script.given if is_given else script.family).get(gender)
    if name_pool and not extra_length:
        return rng.choice(name_pool.split())
    syllables = [script.consonants, script.vowels] * (1 + extra_length)
    stem_pattern = syllables if is_given else [*syllables, script.consonants]
    endings = (script.given_endings if is_given else script.family_endings)[gender]
    return "".join(map(rng.choice, [*stem_pattern, endings.split()]))


def _scramble(rng: Random, text: str) -> str:
    """Randomise digits and letters, preserving class, script, case and all other characters."""
    return "".join(rng.choice(_same_class_characters(char)) for char in text)


def _same_class_characters(char: str) -> str:
    if char.isdigit():
        return string.digits
    if not char.isalpha():
        return char
    if script := detect_script(char):
        letters = script.consonants + script.vowels
        return letters.upper() if char.isupper() else letters
    block = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    return "".join(
        other for other in block if _letter_class(other) == _letter_class(char)
    )


def _letter_class(char: str) -> tuple[str, str]:
    return unicodedata.category(char), unicodedata.name(char, "").partition(" ")[0]
