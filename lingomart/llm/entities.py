"""Detect personally identifiable information (PII) and secrets in text."""

import re
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from lingomart.llm.names import FEMALE, FEMININE_SURNAME_ENDINGS, MALE, TITLES

# Entity types compared by alphanumeric characters only, ignoring formatting.
NUMERIC_KINDS = ("card", "iban", "phone", "ssn")
NAME_KINDS = ("given_name", "surname")

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
# An international calling code is one digit, one of the listed two-digit codes, or three digits.
_COUNTRY = (
    r"\+(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})[ .-]?"
)
_SECRET_LABEL = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']? ?"
)

# Groups are named by entity type. Text matched outside the group is context, not in the mention.
_PATTERNS = (
    r"(?<![\w.%+-])(?P<email>[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,})",
    rf"{_SECRET_LABEL}[=:] ?(?P<quote>[\"'])(?P<secret>[^\s\"']{{4,}}+)(?P=quote)",
    rf"{_SECRET_LABEL}(?:= ?|: ?(?=\p{{L}}*+[0-9]))(?P<secret>[^\s\"'&,;]{{5,}}[\w=])",
    # Documented access key prefixes for selected providers.
    r"\b(?:AKIA|ASIA)(?P<secret>[A-Z0-9]{16})\b",
    r"\b(?:gh[opsur]_|[ps]k_(?:live|test)_)(?P<secret>[A-Za-z0-9]{20,})",
    r"\b(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
    r"\b(?<![0-9]\.)(?P<card>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
    r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
    rf"(?<![0-9]\.?)(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.?[0-9])",
    rf"(?<![\w:])(?P<ipv6>(?:{_HEXTET}:){{7}}{_HEXTET}"
    rf"|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}})\b",
    r"(?<![\w-])(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?!-?\w)",
    r"(?<![\w+])(?:\+1[ .-]?)?(?P<phone>(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})\b",
    rf"(?<![\w+]){_COUNTRY}(?P<phone>(?:\([0-9]{{1,4}}\) ?)?[0-9](?:[ -]?[0-9]){{6,11}})\b",
)
_ENTITY = regex.compile("|".join(_PATTERNS))
# Prefilter: every pattern match contains one of these, and they are much cheaper to search for.
_DATA_HINT = re.compile(r"[0-9@=:_]|A[KS]IA")
_CAPITALISED = r"(?:O'|Mc|Mac)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?\b"
_WORD = regex.compile(r"\b(?:O')?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)?")


class Mention(NamedTuple):
    """A text span in code point offsets. Mentions of the same entity share a kind and value."""

    start: int
    end: int
    kind: str
    value: str
    gender: str | None


class EntityFinder:
    """Detects structured data by regex and checksum, and people by title or known given name."""

    def __init__(self, given_names: Mapping[str, str | None]) -> None:
        self._given_names = dict(given_names)
        self._titles = {
            variant: gender
            for gender, titles in TITLES.items()
            for title in titles
            for variant in (title, title.rstrip("."))
        }
        self._person = regex.compile(
            rf"\b(?:(?P<title>\L<titles>) (?:(?P<given>{_CAPITALISED}) )?|(?P<given>\L<names>) )"
            rf"(?!\L<titles> )(?P<surname>{_CAPITALISED})",
            titles=list(self._titles),
            names=list(given_names),
        )
        prefix_pattern = "|".join(
            rf"\Q{prefix}\E" for prefix in (*self._titles, *given_names)
        )
        self._person_hint = f"(?:{prefix_pattern}) "

    def mentions(self, texts: pa.Array) -> list[list[Mention]]:
        """Return the non-overlapping mentions in each text, ordered by position."""
        mentions_by_row = [[] for _ in range(len(texts))]
        candidate_rows = _find_matching_indices(
            texts, f"{_DATA_HINT.pattern}|{self._person_hint}"
        )
        for prefilter, detect in (
            (_DATA_HINT.pattern, _find_pattern_mentions),
            (self._person_hint, self._people),
        ):
            for row in candidate_rows.take(
                _find_matching_indices(texts.take(candidate_rows), prefilter)
            ).to_pylist():
                mentions_by_row[row] += detect(texts[row].as_py())
        return list(map(_remove_overlaps, mentions_by_row))

    def _people(self, text: str) -> Iterator[Mention]:
        """Detect person names and yield every occurrence of each part, even on its own."""
        name_parts = {}
        for match in self._person.finditer(text):
            given_name = match["given"]
            surname = match["surname"].lower()
            if given_name and given_name.lower() == surname:
                continue
            if given_name:
                gender = self._titles.get(match["title"]) or self._given_names.get(
                    given_name
                )
                name_parts.setdefault(given_name.lower(), ("given_name", gender))
            surname_gender = (
                FEMALE if surname.endswith(FEMININE_SURNAME_ENDINGS) else MALE
            )
            name_parts.setdefault(surname, ("surname", surname_gender))
        for word in _WORD.finditer(text) if name_parts else ():
            if (value := word[0].lower()) in name_parts:
                kind, gender = name_parts[value]
                yield Mention(*word.span(), kind, value, gender)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum remainder, which is 0 for a valid card number."""
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_matching_indices(texts: pa.Array, pattern: str) -> pa.Array:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern))


def _remove_overlaps(mentions: list[Mention]) -> list[Mention]:
    non_overlapping = []
    for mention in sorted(mentions, key=lambda mention: (mention.start, -mention.end)):
        if not non_overlapping or mention.start >= non_overlapping[-1].end:
            non_overlapping.append(mention)
    return non_overlapping


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    line_spans = (
        line.span() for line in re.finditer(".+", text) if _DATA_HINT.search(line[0])
    )
    for match in chain.from_iterable(
        _ENTITY.finditer(text, *span) for span in line_spans
    ):
        kind = match.lastgroup
        value = match[kind] if kind == "secret" else match[kind].lower()
        if kind in NUMERIC_KINDS:
            value = "".join(filter(str.isalnum, value))
        if _is_valid(kind, value):
            yield Mention(*match.span(kind), kind, value, None)


def _is_valid(kind: str, value: str) -> bool:
    if kind == "card":
        return luhn_remainder(value) == 0
    return (
        iban_remainder(value) == 1 if kind == "iban" else any(map(str.isalnum, value))
    )
