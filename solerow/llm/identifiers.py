"""Detect fixed-format personal data and other candidate identifiers in a single text."""

from collections.abc import Iterator
from typing import NamedTuple

import regex

CONTEXT_CHARACTERS = 80
MIN_LENGTH, MAX_LENGTH = 6, 64
# This character class means the same in Python and Java regex syntax.
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"


class Mention(NamedTuple):
    """A span and its two preceding words. ``kind`` is None for an unclassified candidate."""

    kind: str | None
    start: int
    end: int
    value: str
    far_word: str | None
    near_word: str | None


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


# Pattern and validator for each kind. (*SKIP) does not affect the matches: it stops the engine from
# retrying inside a run that already failed, which would take quadratic time.
_SEED_RULES = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
SEED_KINDS = tuple(_SEED_RULES)
ADJACENT_KIND_PREFIX = "adjoining_"

_PLAIN_CARD = regex.compile(r"\b[0-9]{12,19}\b")
_DIGIT_OR_AT_SIGN = regex.compile("[0-9@]")
# A token containing a digit or an at sign. Allows inner punctuation and spaces between digits.
_CANDIDATE = regex.compile(
    r"(?=[\w@])(?:[^\W0-9]++|[.+/-](?=\w))*+(*SKIP)"
    r"[0-9@](?:[\w@]++|[.+/-](?=\w)|(?<=[0-9]) (?=[0-9]))*+"
)
_WORDS_BEFORE = regex.compile(
    f"(?:([{WORD_CHARACTERS}]+)[^{WORD_CHARACTERS}]+)?([{WORD_CHARACTERS}]+)[^{WORD_CHARACTERS}]*",
    regex.REVERSE,
)


def find_seed_spans(text: str) -> list[tuple[str, int, int]]:
    """Return each kind's valid leftmost non-overlapping matches, ordered by start and kind."""
    spans = [
        (kind, *match.span())
        for line_bounds in _iter_candidate_lines(text)
        for kind, (pattern, is_valid) in _SEED_RULES.items()
        for match in pattern.finditer(text, *line_bounds)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_known_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the spans from ``find_seed_spans``, plus numbers it misses due to an adjacent match.

    A phone number followed by a card number forms one long match that fails both validators. Such
    numbers validate once adjacent spans are masked; their kinds start with ``ADJACENT_KIND_PREFIX``.
    """
    spans = find_seed_spans(text)
    masked_text = _mask_spans(text, spans)
    while new_spans := find_seed_spans(masked_text) or _find_plain_cards(masked_text):
        spans += [
            (ADJACENT_KIND_PREFIX + kind, start, end) for kind, start, end in new_spans
        ]
        masked_text = _mask_spans(masked_text, new_spans)
    return sorted(spans, key=lambda span: span[1])


def find_mentions(text: str) -> list[Mention]:
    """Return known spans and identifier-like tokens that do not overlap them, sorted by start."""
    spans, covered = find_known_spans(text), bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    spans += [
        (None, *match.span())
        for line_bounds in _iter_candidate_lines(text)
        for match in _CANDIDATE.finditer(text, *line_bounds)
        if MIN_LENGTH <= len(match[0]) <= MAX_LENGTH
        and covered.find(1, *match.span()) < 0
    ]
    return [
        Mention(kind, start, end, text[start:end], *_words_before(text, start))
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


def _find_plain_cards(text: str) -> list[tuple[str, int, int]]:
    return [
        ("card", *match.span())
        for line_bounds in _iter_candidate_lines(text)
        for match in _PLAIN_CARD.finditer(text, *line_bounds)
        if _is_card(match[0])
    ]


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace each span's characters with newlines. Spans must be sorted by start."""
    parts, cursor = [], 0
    for _, start, end in spans:
        parts += [text[cursor:start], "\n" * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of each line that contains a digit or an at sign.

    Every mention contains one of these characters and lies within a single line.
    """
    end = 0
    while match := _DIGIT_OR_AT_SIGN.search(text, end):
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield text.rfind("\n", 0, match.start()) + 1, end


def _words_before(text: str, start: int) -> tuple[str | None, str | None]:
    match = _WORDS_BEFORE.match(text, max(start - CONTEXT_CHARACTERS, 0), start)
    return match.groups() if match else (None, None)
