"""Content-addressed storage: store each distinct long text once and reference it by fingerprint."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import any_value, count, sha2

from solerow.functions.columns import col, cols
from solerow.functions.hashing import text_fingerprint
from solerow.operators.skew import HotKeys
from solerow.sources.folders import Folder, Location, staged, write_parquet
from solerow.tables.verification import require_same_rows
from solerow.validation import require_comparable


def store_content_once(df: DataFrame, text_col: str, dst: Location) -> None:
    """Split ``df`` into the tables ``dst/content`` and ``dst/refs``.

    ``content`` has each non-null text once, with its ``fingerprint`` and ``n_refs``. ``refs`` has
    every row with the fingerprint in place of the text. Both are committed atomically, and only if
    a round-trip check reproduces ``df`` exactly. The texts are shuffled only once, as the check
    compares their SHA-256 hashes, recomputed on both sides.
    """
    require_comparable(df, text_col=[text_col], columns=df.columns)
    fingerprinted_df = df.withColumn("fingerprint", text_fingerprint(col(text_col)))
    content_df = (
        fingerprinted_df.filter(col(text_col).isNotNull())
        .groupBy("fingerprint")
        .agg(any_value(col(text_col)).alias(text_col), count("*").alias("n_refs"))
    )
    with staged(Folder(df.sparkSession, dst)) as staging_dir:
        write_parquet(content_df, staging_dir / "content")
        write_parquet(fingerprinted_df.drop(text_col), staging_dir / "refs")
        hash_exprs = {text_col: sha2(col(text_col), 256)}
        restored_df = restore_content(df.sparkSession, staging_dir, hash_exprs).select(
            *cols(df.columns)
        )
        error_message = "the stored content does not restore the input"
        require_same_rows(df.withColumns(hash_exprs), restored_df, error_message)


def restore_content(
    spark: SparkSession, path: Location, derived: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the rows written by ``store_content_once``, with ``fingerprint`` and ``n_refs``.

    ``derived`` columns are computed once per distinct text, before the join. Selecting only
    those avoids shuffling the text.
    """
    folder = Folder(spark, path)
    refs_df = (folder / "refs").read()
    content_df = (folder / "content").read()
    content_df = content_df.withColumns(dict(derived or {}))
    return HotKeys.find(refs_df, ["fingerprint"]).lookup(
        refs_df, content_df, "left", refs_df.columns
    )
