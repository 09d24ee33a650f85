"""Corpus preprocessing pipeline: clean, deduplicate, decontaminate and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and all but the last preserve
the schema of ``docs``. Each stage's output is materialized as Parquet and read back by the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewire.llm.bpe import decode_ids, encode_documents
from tastewire.llm.decontamination import drop_contaminated
from tastewire.llm.line_chunks import remove_repeated_chunks
from tastewire.llm.near_duplicates import drop_near_duplicates
from tastewire.llm.quality import clean_documents
from tastewire.operators.frames import repartition_small_scan
from tastewire.storage.scratch import materialize
from tastewire.storage.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including null and empty documents."""
    return clean_documents(repartition_small_scan(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate multi-line chunks, keeping the first occurrence, and drop documents that contain only duplicates."""
    return remove_repeated_chunks(repartition_small_scan(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates (80% overlap of five-word shingles).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(repartition_small_scan(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty documents are kept."""
    return drop_contaminated(
        repartition_small_scan(docs), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, decoded ``text`` and ``n_tokens``. Null text is treated as empty."""
    return decode_ids(encode_documents(repartition_small_scan(docs))).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
