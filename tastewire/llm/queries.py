"""Queries that run the operators on a data directory's ``documents``, summarizing large outputs as sizes and digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewire.llm.bpe import decode_ids, encode_documents, concat_token_pieces
from tastewire.llm.decontamination import find_contamination
from tastewire.llm.line_chunks import find_repeated_chunks
from tastewire.llm.near_duplicates import find_near_duplicates
from tastewire.llm.quality import assess_quality
from tastewire.llm.sharding import assign_shards
from tastewire.llm.signatures import MinHash
from tastewire.llm.substrings import find_repeated_substrings
from tastewire.llm.token_shards import write_token_shards
from tastewire.llm.tokenizer import load_tokenizer
from tastewire.operators.frames import repartition_small_scan
from tastewire.storage.scratch import create_scratch_folder
from tastewire.storage.tables import read_table

END_OF_DOCUMENT = 2
SHARDS = 40


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return _with_id_bytes(
        decode_ids(encode_documents(_read_documents(spark, data_dir)))
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of word bigrams and flag each cluster's representative."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, ``benchmark`` match count, and closest item with its edit distance."""
    closest_match = F.get("leaks", 0)
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["edits"].alias("closest_edits"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 100 bytes or more that occur earlier in the corpus, and hash the remainder."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return find_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts of chunks, duplicate chunks and removed lines, and its deduplicated text."""
    return find_repeated_chunks(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_chunks",
        F.size("removed_chunks").cast("long").alias("n_removed"),
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "kept_text",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, rejected line counts by rule, and pass/fail flag."""
    quality_df = assess_quality(_read_documents(spark, data_dir))
    return quality_df.withColumn("clean_sha256", F.sha2("clean_text", 256)).drop(
        "clean_text"
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    folder = create_scratch_folder(spark, "tokens") / "shards"
    shards = write_token_shards(
        read_table(spark, data_dir, "documents"), folder.path, END_OF_DOCUMENT
    )
    n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
    return shards.documents(packed=True).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after shuffling, and its size including a 16-byte header.

    Shards are balanced by row count. Adding a shard reassigns nearly every row, so ``grown_shard`` is null.
    """
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _with_id_bytes(encoded_df: DataFrame) -> DataFrame:
    """Add ``id_bytes``: the ``ids`` as little-endian unsigned 32-bit integers."""
    id_hex = F.format_string(
        "%02x" * 4, *(F.shiftright("id", bits) % 256 for bits in range(0, 32, 8))
    )
    lookup_df = encoded_df.sparkSession.range(
        load_tokenizer().get_vocab_size()
    ).withColumn("piece", F.unhex(id_hex))
    return concat_token_pieces(encoded_df, lookup_df, "id_bytes")
