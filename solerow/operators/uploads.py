"""Report on uploaded JSON-lines files, given as rows of file name, line number and raw text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from solerow.functions.hashing import multiset_digest, row_fingerprint
from solerow.operators.batches import mark_replays
from solerow.operators.ordered import KeyOrder
from solerow.sources.json_lines import BLANK, LineSchema, parse_and_validate_lines
from solerow.validation import require_columns


def build_upload_report(lines: DataFrame, schema: LineSchema) -> DataFrame:
    """Return ``n_blank``, ``n_valid``, ``n_invalid`` and ``copy_of`` for each ``file_name``.

    Files are duplicates if they have the same ``raw_line`` values in ``line_no`` order. ``copy_of``
    is the file name that sorts first in a duplicate group, or null for that file itself. Each line
    is fingerprinted with its rank, so files are compared without reassembling them in one task.
    """
    require_columns(lines, lines=["file_name", "line_no", "raw_line"])
    ranked = KeyOrder.fit(lines, ["file_name"], ["line_no"]).row_number(lines, "__rank")
    ranked = ranked.withColumn(
        "__fingerprint", row_fingerprint(ranked, ["__rank", "raw_line"])
    )
    problem = col("problem")
    file_stats = (
        parse_and_validate_lines(ranked, schema)
        .groupBy("file_name")
        .agg(
            count_if(problem == BLANK).alias("n_blank"),
            count_if(problem.isNull()).alias("n_valid"),
            count_if(problem != BLANK).alias("n_invalid"),
            multiset_digest(col("__fingerprint")).alias("digest"),
        )
    )
    report = mark_replays(file_stats, "file_name", ["file_name"])
    return report.drop("digest").withColumnRenamed("replay_of", "copy_of")
