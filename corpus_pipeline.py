"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last preserve their input columns, including any extra ones. Null text is treated as
empty, ids may be null or duplicated, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.llm.exact_dedup import drop_duplicates
from fundsieve.llm.language import drop_unidentified, train_language_model
from fundsieve.llm.reports import pack_with_checksums
from fundsieve.llm.secret_scan import redact_secrets
from fundsieve.llm.simhash import drop_near_duplicates
from fundsieve.llm.tables import read_corpus_table
from fundsieve.scratch import drop_materialized, materialize_with_cleanup


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language identifier on labelled documents and drop clearly unidentified documents.

    Texts with no letters are always dropped. A document does not need a label to be kept.
    """
    return drop_unidentified(
        docs, train_language_model(docs.select("doc_id", "text", "lang"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping a single row with the longest variant."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash distance, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``, keeping every document."""
    redacted_df = docs.withColumn("text", redact_secrets("text"))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with token ids and position in a 1,024-token sequence."""
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared scratch directory and deleted once
    the next stage completes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        drop_materialized(previous)
    return docs
