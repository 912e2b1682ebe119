"""Find credentials by their known forms and by their entropy, with built-in functions only."""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    greatest,
    instr,
    length,
    lit,
    regexp_extract,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from solerow.llm.corpus import select_texts
from solerow.llm.spans import let, locate_matches, prefix_scan

# Sums of c * log2(c) are kept as integers in this unit, so that sliding accumulates no error.
FIXED_POINT_SCALE = 2**32


@dataclass(frozen=True)
class SecretPattern:
    """A match is a secret if the pattern's ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A run of ``alphabet`` is a secret if some ``window`` of it has ``min_bits`` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
# Each threshold lies a little below the mean entropy of a random window of its class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + "234567", window=20, min_bits=3.5
    ),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)
ALLOW_LIST = (
    # Words, names in code and paths: letters in one case or in humps, and short numbers.
    r"^(?:[A-Z]?[a-z]{2,}+|[a-z](?![A-Za-z])|[0-9]{1,4}+(?![A-Za-z0-9])|[/_-])++$",
    r"^[A-Z/_-]++$",
    r"^[0-9]++$",
    # UUIDs, placeholders and spelled-out alphabets.
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)example|sample|dummy|placeholder|changeme|xxxxxx|0123456789|abcdefghij",
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each row's ``doc_id`` and ``spans``: ``kind``, ``start`` and exclusive ``end``.

    Matches of the ``KNOWN_FORMS`` are always reported. Each long run of a character class is a
    candidate too. It is reported if a sliding window reaches the class's Shannon entropy, unless
    a Java pattern of ``allow_list`` occurs in it or it lies within another span. Spans are ordered
    by start, then by kind as listed. Nothing is shuffled.

    A null or empty text has no spans. Every row is scanned by itself, whatever its id.
    """
    text = col("text")
    found = [_find_pattern_matches(text, form) for form in SECRET_PATTERNS]
    found += [
        _find_high_entropy_runs(text, characters, allow_list) for characters in classes
    ]
    kinds = array(*[lit(rule.kind) for rule in (*SECRET_PATTERNS, *classes)])
    ranked = concat(
        *[_to_sortable_spans(matches, rank) for rank, matches in enumerate(found)]
    )
    widest_first = sort_array(ranked)
    spans = transform(
        sort_array(let(widest_first, _drop_nested_entropy_spans)),
        lambda span: struct(
            kinds[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return select_texts(docs, id_col, text_col).select("doc_id", spans.alias("spans"))


def max_window_entropy(value: Column, characters: CharacterClass) -> Column:
    """The greatest entropy, in bits a character, of any window of a string of that class.

    A window's entropy is ``log2(w) - sum(c * log2(c)) / w`` over its counts ``c``. Each step
    changes the counts of the entering and the leaving character, and only their terms of the sum.
    """
    width = characters.window
    terms = [
        round(c * math.log2(max(c, 1)) * FIXED_POINT_SCALE) for c in range(width + 1)
    ]
    gain = lit([later - earlier for earlier, later in zip(terms, terms[1:])]).cast(
        "array<long>"
    )

    def steps(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, index: struct(
                symbol.alias("enters"),
                coalesce(get(symbols, index - width), lit(-1)).alias("leaves"),
                (index >= width - 1).alias("is_full"),
            ),
        )

    def slide(state: Column, step: Column) -> Column:
        lost = when(step.leaves >= 0, gain[state.counts[step.leaves] - 1]).otherwise(0)
        change = when(
            step.enters != step.leaves, gain[state.counts[step.enters]] - lost
        )
        total = state.total + change.otherwise(0)
        counts = transform(
            state.counts,
            lambda n, at: n
            + (at == step.enters).cast("int")
            - (at == step.leaves).cast("int"),
        )
        return _window_state(
            counts, total, F.least(state.least, when(step.is_full, total))
        )

    symbols = transform(
        split(value, ""), lambda c: instr(lit(characters.alphabet), c) - 1
    )
    no_counts = array_repeat(lit(0), len(characters.alphabet))
    empty = _window_state(
        no_counts, lit(0).cast("long"), lit(terms[width]).cast("long")
    )
    least = aggregate(let(symbols, steps), empty, slide, lambda state: state.least)
    return (terms[width] - least) / (FIXED_POINT_SCALE * width)


def _window_state(counts: Column, total: Column, least: Column) -> Column:
    return struct(counts.alias("counts"), total.alias("total"), least.alias("least"))


def _find_pattern_matches(text: Column, form: SecretPattern) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            length(regexp_extract(match.value, form.pattern, form.group))
            >= form.min_length
        )

    return F.filter(locate_matches(text, form.pattern), is_long_enough)


def _find_high_entropy_runs(
    text: Column, characters: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allowed = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    member = f"[{re.escape(characters.alphabet)}]"

    def is_secret(match: Column) -> Column:
        is_random = max_window_entropy(match.value, characters) >= characters.min_bits
        return ~match.value.rlike(allowed) & is_random

    runs = locate_matches(text, f"(?<!{member}){member}{{{characters.window},}}")
    return F.filter(runs, is_secret)


def _to_sortable_spans(matches: Column, rank: int) -> Column:
    """Spans that sort by start, then with the longest first."""
    return transform(
        matches,
        lambda match: struct(
            match.start.alias("start"),
            (-match.end).alias("minus_end"),
            lit(rank).alias("rank"),
        ),
    )


def _drop_nested_entropy_spans(spans: Column) -> Column:
    """Drop the entropy spans that end no later than a span before them."""

    def unless_nested(span: Column, reach: Column) -> Column:
        end = -span.minus_end
        kept = struct(
            span.start.alias("start"), span.rank.alias("rank"), end.alias("end")
        )
        return when((span.rank < len(SECRET_PATTERNS)) | (end > reach), kept)

    ends = transform(spans, lambda span: -span.minus_end)
    reached = prefix_scan(ends, lambda one, other: greatest(one, other))
    judged = zip_with(spans, concat(array(lit(0)), reached), unless_nested)
    return F.filter(judged, lambda span: span.isNotNull())
