"""Validate JSON Lines against a declared schema without type coercion."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    substr,
    trim,
    try_variant_get,
    url_decode,
    when,
)

from solerow.errors import SchemaError
from solerow.functions.columns import col
from solerow.functions.json_text import select_json_members, parse_strict_object
from solerow.sources.folders import Folder, Location

BLANK = "blank"
FIELD_TYPES = ("BIGINT", "STRING", "BOOLEAN")
# By default, the file source skips files modified over a week before the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

_URI_PREFIX_PATTERN = "^[^:/]+:(//[^/]*)?"


@dataclass(frozen=True)
class LineSchema:
    """The expected schema of a JSON line. Undeclared fields are ignored.

    Attributes:
        members: Maps each field name to one of ``FIELD_TYPES``. A ``BIGINT`` is a 64-bit
            integer written without a fraction or exponent.
        required: The fields that must be present and non-null.
    """

    members: Mapping[str, str]
    required: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not set(self.members.values()) <= set(FIELD_TYPES):
            raise SchemaError(
                f"member types must be among {FIELD_TYPES}, got {self.members}"
            )
        if not set(self.required) <= set(self.members):
            raise SchemaError(f"required members {self.required} must all be declared")


def parse_and_validate_lines(lines_df: DataFrame, schema: LineSchema) -> DataFrame:
    """Parse ``raw_line`` into one column per declared field and add a ``problem`` column.

    ``problem`` is null for valid lines, ``BLANK`` for lines that are empty or only spaces, and
    the validation error otherwise. The parsed columns are only meaningful for valid lines.
    """
    fields = F.col("__members")
    field_exprs = {
        name: try_variant_get(fields[name], "$", dtype)
        for name, dtype in schema.members.items()
    }
    validation_error = coalesce(
        when(trim("raw_line") == "", BLANK),
        when(fields.isNull(), "not one strict JSON object"),
        *[
            when(
                _has_type_mismatch(fields[name], dtype),
                f"{name} is not of type {dtype}",
            )
            for name, dtype in schema.members.items()
        ],
        *[when(col(name).isNull(), f"{name} is missing") for name in schema.required],
    )
    # Spark does not inline generators (explode) into later filters, so each line is parsed once.
    line = F.col("raw_line")
    fast_path = F.col("__quick")
    fallback = parse_strict_object(F.col("__known"))
    parsed_df = (
        lines_df.withColumn("__quick", explode(array(parse_strict_object(line))))
        .withColumn(
            "__known",
            select_json_members(when(fast_path.isNull(), line), schema.members),
        )
        .withColumn("__members", explode(array(coalesce(fast_path, fallback))))
    )
    validated_df = parsed_df.withColumns(field_exprs).withColumn(
        "problem", validation_error
    )
    return validated_df.drop("__quick", "__known", "__members")


def stream_lines(spark: SparkSession, folder: Location) -> DataFrame:
    """Stream lines from all existing and new files under ``folder``, regardless of file age.

    Returns ``raw_line`` and ``file_name``, the path relative to ``folder``. Spark cannot read
    hidden files; use ``list_hidden_paths`` to find them.
    """
    root = Folder(spark, folder)
    reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    lines_df = reader.text(root.path, lineSep="\n", recursiveFileLookup=True)
    uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    path = regexp_replace(uri, _URI_PREFIX_PATTERN, "")
    root_path = re.sub(_URI_PREFIX_PATTERN, "", root.uri)
    relative_path = substr(path, lit(len(root_path) + 2))
    return lines_df.select(
        relative_path.alias("file_name"), F.col("value").alias("raw_line")
    )


def list_hidden_paths(folder: Folder) -> list[str]:
    """List relative paths of entries named ``_*`` or ``.*``, except ``_SUCCESS`` and CRC files."""
    patterns = ["*/" * level + "[_.]*" for level in range(folder.depth())]
    matches = [entry for pattern in patterns for entry in folder.glob(pattern)]
    relative_paths = [entry.uri.removeprefix(f"{folder.uri}/") for entry in matches]
    return [path for path in relative_paths if not path.endswith(("_SUCCESS", ".crc"))]


def _has_type_mismatch(value: Column, expected_type: str) -> Column:
    return ~schema_of_variant(value).isin(expected_type, "VOID")
