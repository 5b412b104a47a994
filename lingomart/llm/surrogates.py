"""Generate surrogate values that preserve an entity's kind, script, gender and format."""

import hmac
import string
import unicodedata
from random import Random

from lingomart.llm.entities import (
    NAME_KINDS,
    NUMERIC_KINDS,
    iban_remainder,
    luhn_remainder,
)
from lingomart.llm.names import SCRIPTS

# The first attempts for a name sample from real names. Surrogates get longer at a fixed attempt
# interval, so that even a format with few possible values cannot be exhausted.
_ATTEMPTS_WITH_REAL_NAMES = 2
_ATTEMPTS_PER_LENGTH = 16

_OCTETS_BY_WIDTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}


class SurrogateGenerator:
    """Generates surrogates seeded by an HMAC of the entity, so reproducing them requires the key."""

    def __init__(self, key: bytes) -> None:
        self._key = key
        self._alphabets: dict[str, str] = {}

    def propose(self, kind: str, value: str, gender: str | None, attempt: int) -> str:
        """Return a candidate surrogate in the same normalised form as ``value``."""
        rng = Random(
            hmac.digest(self._key, f"{kind} {attempt} {value}".encode(), "sha256")
        )
        extra_length = attempt // _ATTEMPTS_PER_LENGTH
        if kind in NAME_KINDS:
            return self._name(kind, value, gender, attempt, rng)
        if kind == "email":
            address, dot, tld = value.rpartition(".")
            return self._scramble("a" * extra_length + address, rng) + dot + tld
        if kind == "ipv4":
            widths = [len(octet) for octet in value.split(".")] + [3] * (
                extra_length - 1
            )
            choices = (
                range(1, 255) if extra_length else _OCTETS_BY_WIDTH[width]
                for width in widths
            )
            return ".".join(str(rng.choice(octets)) for octets in choices)
        scrambled = self._scramble(value + "0" * extra_length, rng)
        if kind == "card":
            payload = value[0] + scrambled[1:-1]
            return f"{payload}{-luhn_remainder(payload + '0') % 10}"
        if kind == "iban":
            country, account = value[:2], scrambled[4:]
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        return (
            rng.choice("234578") + scrambled[1:] if kind in NUMERIC_KINDS else scrambled
        )

    def _name(
        self, kind: str, value: str, gender: str | None, attempt: int, rng: Random
    ) -> str:
        extra_length = attempt // _ATTEMPTS_PER_LENGTH
        script = SCRIPTS.get(_get_script_and_category(value[0])[0])
        if script is None:
            return self._scramble(value + value[-1] * extra_length, rng)
        use_real_name = attempt < _ATTEMPTS_WITH_REAL_NAMES
        stem = "".join(
            map(rng.choice, [script.consonants, script.vowels] * (2 + attempt // 4))
        )
        if kind == "surname":
            real_stem = rng.choice(script.surname_stems.lower().split())
            stem = real_stem if use_real_name else stem + rng.choice(script.consonants)
            return stem + script.surname_endings[gender]
        if use_real_name and gender:
            return rng.choice(script.given_names[gender].lower().split())
        return stem + rng.choice(script.given_endings[gender].split())

    def _scramble(self, value: str, rng: Random) -> str:
        """Replace digits with random digits and letters with random ones of the same script and case."""
        is_hex = all(char in string.hexdigits for char in value if char.isalnum())
        alphabets = map(self._alphabet, value)
        if is_hex:
            alphabets = (chars[:6] if chars.isalpha() else chars for chars in alphabets)
        return "".join(map(rng.choice, alphabets))

    def _alphabet(self, char: str) -> str:
        if char not in self._alphabets:
            block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
            candidates = (
                c for c in block if c.isalnum() and c.swapcase().swapcase() == c
            )
            alphabet = "".join(
                c
                for c in candidates
                if _get_script_and_category(c) == _get_script_and_category(char)
            )
            self._alphabets[char] = alphabet or char
        return self._alphabets[char]


def format_like_mention(mention: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the separators and case of the original mention."""
    if kind in NUMERIC_KINDS:
        chars = iter(surrogate.upper())
        return "".join(
            next(chars) if char.isalnum() else char for char in mention
        ) + "".join(chars)
    if kind == "secret":
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    if kind in NAME_KINDS:
        return surrogate.capitalize()
    template = mention.ljust(len(surrogate))
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(template, surrogate)
    )


def _get_script_and_category(char: str) -> tuple[str, str]:
    """Return a character's script (the first word of its Unicode name) and Unicode category."""
    return unicodedata.name(char, "").partition(" ")[0], unicodedata.category(char)
