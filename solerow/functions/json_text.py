"""Strict JSON parsing.

``from_json`` coerces types, accepts duplicate keys and ignores content after the first value.
That is too lenient for comparing payloads or validating a line before loading it.
"""

import json
import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_from_entries,
    md5,
    regexp_extract_all,
    size,
    sort_array,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# JSON grammar (RFC 8259) for an object whose values are strings or null. Surrogate escapes must
# be paired. All quantifiers are possessive, so matching is linear in the input length.
_SPACE = r"[ \t\n\r]*+"
_HEX = "[0-9a-fA-F]"
_CODE_POINT = rf"\\u(?![dD][89a-fA-F]){_HEX}{{4}}"
_SURROGATE_PAIR = rf"\\u[dD][89abAB]{_HEX}{{2}}\\u[dD][c-fC-F]{_HEX}{{2}}"
_STRING = rf'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|{_CODE_POINT}|{_SURROGATE_PAIR})*+"'
_MEMBER = rf"{_STRING}{_SPACE}:{_SPACE}(?:{_STRING}|null){_SPACE}"
_FLAT_OBJECT = (
    rf"\A{_SPACE}\{{{_SPACE}(?:{_MEMBER}(?:,{_SPACE}{_MEMBER})*+)?+\}}{_SPACE}\z"
)
_NO_LONE_SURROGATE = rf"\A(?:[^\\]++|\\[^u]|{_CODE_POINT}|{_SURROGATE_PAIR})*+\z"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN = rf"{_SPACE}({_STRING}|{_NUMBER}|true|false|null|[\[\]{{}}:,]){_SPACE}"

# Valid next token types, by current token type and the container that is open after that token.
_VALUE = {"{", "[", "scalar"}
_VALUE_ENDS = ("}", "]", "scalar")
_NEXT_TOKENS_IN_ARRAY = {"[": _VALUE | {"]"}, ",": _VALUE} | dict.fromkeys(
    _VALUE_ENDS, {",", "]"}
)
_NEXT_TOKENS_IN_OBJECT = {"{": {"name", "}"}, ",": {"name"}, "name": {":"}, ":": _VALUE}
_NEXT_TOKENS_IN_OBJECT |= dict.fromkeys(_VALUE_ENDS, {",", "}"})


def canonical_json(text: Column) -> Column:
    """Return the canonical serialization of a flat JSON object.

    An object with unique keys and only string or null values is rewritten with sorted keys,
    decoded escapes and no whitespace. Any other input is returned unchanged.
    """
    canonical = coalesce(to_json(try_parse_json(text)), _sort_members(text))
    return coalesce(when(text.rlike(_FLAT_OBJECT), canonical), text)


def parse_strict_object(text: Column) -> Column:
    """Parse text containing exactly one JSON object into a ``map<string,variant>``.

    Returns null for malformed JSON, non-object values, duplicate keys at any depth, trailing
    content, or an unpaired surrogate, which the parser would replace with a question mark.
    """
    # The parser stops after the first value, so wrap the text in an array followed by its checksum.
    # The checksum is only parsed as the second element if the text is exactly one complete value.
    checksum = md5(text)
    items = try_parse_json(concat(lit("["), text, lit(',"'), checksum, lit('"]')))
    validated = F.filter(
        array(items),
        lambda parsed: try_variant_get(parsed, "$[1]", "string") == checksum,
    )
    members = try_variant_get(get(validated, 0), "$[0]", "map<string,variant>")
    return when(text.rlike(_NO_LONE_SURROGATE), members)


def select_json_members(text: Column, names: Collection[str]) -> Column:
    """Project a strictly valid JSON object onto the named members, or return null if invalid.

    Spark's parser rejects deep nesting, long numbers and long keys. This parser has no such limits
    but runs in Python, so use it only as a fallback for rows Spark rejected. Selected array and
    object values are replaced with an empty array. The UDF is a closure, so executors do not need
    the library installed.
    """
    match_token = re.compile(_TOKEN).match
    selected_keys = set(names)

    def project_line(line: str) -> str | None:
        # One stack entry per open container: the keys seen so far, or None for an array.
        members = []
        stack = []
        expected = {"{"}
        pos = 0
        key = None
        while token_match := match_token(line, pos):
            pos, token = token_match.end(), token_match[1]
            kind = (
                token
                if token in "[]{}:,"
                else "name" if "name" in expected else "scalar"
            )
            if kind not in expected or kind == "name" and token[0] != '"':
                return None
            if (
                kind in ("{", "[", "scalar")
                and len(stack) == 1
                and key in selected_keys
            ):
                members.append(
                    f"{json.dumps(key)}:{token if kind == 'scalar' else '[]'}"
                )
            if kind == "name":
                key = json.loads(token)
                if key in stack[-1]:
                    return None
                stack[-1].add(key)
            elif kind in ("{", "["):
                stack.append(set() if kind == "{" else None)
            elif kind in ("}", "]"):
                stack.pop()
            if not stack:
                return f"{{{','.join(members)}}}" if pos == len(line) else None
            expected = (
                _NEXT_TOKENS_IN_ARRAY if stack[-1] is None else _NEXT_TOKENS_IN_OBJECT
            )[kind]
        return None

    def project_batch(lines: pa.Array) -> pa.Array:
        return pa.array(
            [project_line(line or "") for line in lines.to_pylist()], pa.string()
        )

    return arrow_udf(project_batch, "string")(text)


def _sort_members(flat_object: Column) -> Column:
    """Canonicalize an object whose keys exceed the parser's limit by parsing them as values."""
    tokens = array_join(regexp_extract_all(flat_object, lit(f"{_STRING}|null"), 0), ",")
    decoded = from_json(concat(lit("["), tokens, lit("]")), "array<string>")

    def to_sorted_json(items: Column) -> Column:
        keys = F.filter(items, lambda _, index: index % 2 == 0)
        values = F.filter(items, lambda _, index: index % 2 == 1)
        members = map_from_entries(sort_array(arrays_zip(keys, values)))
        return when(size(array_distinct(keys)) == size(keys), to_json(members))

    return transform(array(decoded), to_sorted_json)[0]
