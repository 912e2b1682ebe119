"""Normalized match keys for user-entered text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)


def null_if_blank(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty or contains only spaces."""
    return when(trim(text) != "", text)


def text_key(text: Column) -> Column:
    """Trim, NFC-normalize and lowercase text regardless of locale. Blank text becomes null.

    ASCII input, which covers nearly all email addresses and codes, takes a fast path. Other input
    uses the ICU library bundled with Spark, so all processing stays in the JVM.
    """
    trimmed = trim(text)
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), trimmed, lit(False)
    )
    # An explicit collation makes lowercasing independent of the JVM locale.
    lowered = collate(lower(collate(normalized, "UNICODE")), "UTF8_BINARY").cast(
        "string"
    )
    has_non_ascii = octet_length(trimmed) > length(trimmed)
    return when(has_non_ascii, lowered).when(trimmed != "", _ascii_lower(trimmed))


def phone_key(phone: Column) -> Column:
    """Strip everything but ASCII digits from a phone number, returning null if none remain."""
    return nullif(regexp_replace(phone, "[^0-9]+", ""), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
