"""Turn a raw corpus into training sequences: filter, deduplicate, decontaminate, redact, pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing
``documents``, ``labels`` and ``benchmark``. All stages except the last preserve the input columns.
Null or empty text passes through unchanged and is packed as a single end-of-document token. Empty
input produces empty output. See each operator's docstring for null and duplicate ID handling.
"""

from pyspark.sql import DataFrame, SparkSession

from solerow.llm import jobs
from solerow.llm.catalog import read_table, table_version
from solerow.llm.decontamination import Benchmark, drop_contaminated
from solerow.llm.near_duplicates import drop_near_duplicates
from solerow.llm.packing import pack_documents
from solerow.llm.personal_data import redact_personal_data
from solerow.llm.toxicity import drop_toxic
from solerow.sources.folders import Folder, Location, claim, publish
from solerow.sources.workspace import releasing_intermediates, new_work_folder

INPUTS = ("documents", "labels", "benchmark")


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return drop_toxic(docs, jobs.build_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and update ``n_chars``."""
    return redact_personal_data(docs, length_col="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning one row per segment with its IDs."""
    return pack_documents(docs, jobs.build_packing_encoder(spark), jobs.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: Location | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed segments.

    Each stage's output is published as the Parquet table ``folder/<stage>`` and read back by the
    next stage. A stage's intermediate tables are deleted as soon as it completes.

    An interrupted run resumes after its last published stage. Raises ``DestinationError`` if the
    folder was initialized with different input files or a different list of stages.
    """
    folder = Folder(spark, folder or new_work_folder(spark, "corpus"))
    versions = {name: table_version(spark, sf_dir, name) for name in INPUTS}
    claim(folder, {"tables": versions, "stages": [name for name, _ in STAGES]})
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if (folder / name).exists():
            docs = (folder / name).read()
            continue
        with releasing_intermediates():
            docs = publish(stage(spark, docs, sf_dir), folder / name)
    return docs
