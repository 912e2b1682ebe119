"""Tests for lines that exceed Spark's JSON parser limits. Malformed lines are intentional."""

import json
import random

from pyspark.sql.functions import col

from solerow.functions.json_text import (
    canonical_json,
    select_json_members,
    parse_strict_object,
)
from solerow.sources.json_lines import LineSchema, parse_and_validate_lines
from tests.comparison import values

OVERSIZED_FIELDS = [
    f'"x":{"[" * 50_000}{"]" * 50_000}',
    f'"x":{"9" * 5_000}',
    f'"{"n" * 60_000}":1',
]


def test_unknown_fields_of_any_size_are_ignored(table):
    valid_lines = [f'{{{field},"id":{i}}}' for i, field in enumerate(OVERSIZED_FIELDS)]
    invalid_suffixes = [
        '"id":"1"}',
        '"id":[1]}',
        '"id":1,"id":1}',
        '"id":1',
        '"id":1}}',
        '"y":{"id":1}}',
    ]
    invalid_lines = [
        f"{{{OVERSIZED_FIELDS[0]},{suffix}" for suffix in invalid_suffixes
    ] + [f'{{"id":{"9" * 5_000}}}']
    lines_df = table(list(zip(valid_lines + invalid_lines)), "raw_line STRING")
    valid_df = parse_and_validate_lines(
        lines_df, LineSchema({"id": "BIGINT"}, ["id"])
    ).filter("problem IS NULL")
    assert values(valid_df, "id") == [0, 1, 2]


def test_both_parsers_accept_the_same_small_lines(table):
    rng = random.Random(1)
    tokens = [*"{}[]:, ", '"a"', '"b"', "1", "-0.5e3", "01", "true", "null"]
    lines = []
    for _ in range(3_000):
        line = '{ "a" : [ 1 , { "b" : null } , [ ] ] , "b" : { } }'.split()
        position = rng.randrange(len(line) + 1)
        line[position : position + rng.randint(0, 3)] = rng.choices(
            tokens, k=rng.randint(0, 2)
        )
        lines.append("".join(line))
    line = col("line")
    is_valid_cols = (
        parse_strict_object(line).isNotNull(),
        select_json_members(line, ["a"]).isNotNull(),
    )
    results = (
        table(list(zip(lines)), "line STRING")
        .select(*is_valid_cols)
        .distinct()
        .collect()
    )
    assert sorted(results) == [(False, False), (True, True)]


def test_canonical_json_handles_very_long_field_names(table):
    fields = {"é" * 60_000: "1", "a": None}
    texts = [
        json.dumps(fields),
        json.dumps(fields, sort_keys=True, ensure_ascii=False, indent=1),
    ]
    texts.append(json.dumps(fields | {"a": ""}))
    canonical_df = table(list(zip(texts)), "text STRING").select(
        canonical_json(col("text"))
    )
    original, reformatted, modified = canonical_df.collect()
    assert original == reformatted != modified
