"""Verify staged output against its source before committing it."""

from pyspark.sql import DataFrame

from solerow.errors import VerificationError
from solerow.operators.audit import diverging_partitions


def require_same_rows(expected: DataFrame, actual: DataFrame, message: str) -> None:
    """Raise ``VerificationError`` unless both DataFrames have the same rows, counting duplicates."""
    for n_actual, n_expected in diverging_partitions(actual, expected).collect():
        raise VerificationError(f"{message} ({n_actual} rows against {n_expected})")
