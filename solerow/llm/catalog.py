"""Input tables and tokenizer files for the built-in corpus jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from solerow.sources import catalog
from solerow.sources.folders import Location

SCHEMAS = {
    "documents": catalog.SCHEMAS["documents"],
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    # Evaluation items that must be excluded from the training data.
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(catalog.table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: Location, name: str) -> int | None:
    """Return a checksum of a table's file paths, sizes and modification times.

    Returns None if the table has no rows. No data columns are read.
    """
    fields = ["file_path", "file_size", "file_modification_time"]
    metadata = read_table(spark, data_dir, name).select(
        *[f"_metadata.{field}" for field in fields]
    )
    return metadata.distinct().agg(bit_xor(xxhash64(*fields))).first()[0]


def tokenizer_file(name: str, folder: Location | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder) / name
