"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, sanitise and tokenise raw documents.

Each stage takes a Spark session, the previous stage's output, and the data directory that contains the ``labels`` and
``benchmark`` tables. All stages but the last preserve the input columns. Null, empty and duplicate rows are handled as
documented by each stage's operator, and every stage accepts an empty table.

Every stage requires ``doc_id`` and ``text``. The first also requires ``source`` and ``lang``, and the fourth
``n_chars``. If a required column is missing, the stage raises an error that names it.
"""

from pyspark.sql import DataFrame, SparkSession

from landtally.llm.chunked_encoding import TOKEN_IDS, encode_documents
from landtally.llm.decontamination import drop_contaminated
from landtally.llm.frames import stored
from landtally.llm.jaccard_join import drop_near_duplicates
from landtally.llm.queries import (
    DOCUMENT_URL_SQL,
    TOKEN_DIGESTS,
    train_defect_classifier,
    read_table,
)
from landtally.llm.sanitisation import sanitise_documents
from landtally.llm.site_quality import drop_rejected


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely low-quality or toxic, based on their text, ``source`` and ``lang``."""
    return drop_rejected(
        docs, train_defect_classifier(spark, docs, sf_dir), DOCUMENT_URL_SQL
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, and update ``n_chars`` where the text changed."""
    return sanitise_documents(docs, length_column="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and of the decoded text."""
    return encode_documents(docs, output=TOKEN_DIGESTS.followed_by(TOKEN_IDS))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", sanitise),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
