"""Predefined queries that apply each corpus operator to a full table in `data_dir`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemover import storage
from lakemover.llm.bpe import ByteLevelBpe, encode_texts
from lakemover.llm.embedding_dedup import cluster_embeddings
from lakemover.llm.jaccard_join import jaccard_components
from lakemover.llm.language_id import identify_languages, train_filters
from lakemover.llm.line_dedup import remove_repeated_lines
from lakemover.llm.packing import tokenize_and_chunk, pack_chunks
from lakemover.llm.quality import score_quality
from lakemover.llm.secret_rules import BASE_RULES
from lakemover.llm.secret_scan import scan_secrets
from lakemover.llm.substring_dedup import remove_repeated_passages
from lakemover.llm.warc_reader import read_pages
from lakemover.llm.warc_writer import write_packages
from lakemover.operators.joins import estimate_input_bytes
from lakemover.sources.folder import read_parquet_table

SEQUENCE_TOKENS = 4096

# Tables below this size per core often have a single row group, which would be read by only one task.
_BYTES_PER_CORE = 4 << 20


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of earlier text."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the base rule findings."""
    scanned = scan_secrets(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to ZIP packages with deduplicated payloads, then read their metadata back."""
    packages = write_packages(
        read_corpus_table(spark, data_dir, "pages"), storage.get_shared_folder(spark)
    )
    return read_pages(packages, with_payload=False).drop("url")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count (cosine similarity >= 0.9), connected component and keep flag."""
    return cluster_embeddings(read_parquet_table(spark, data_dir, "embeddings"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, keep flag and probability of being high quality."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return score_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with filters trained on 80% of the corpus; the rest is `held_out`."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    return identify_languages(
        docs.drop("lang"), train_filters(docs.filter("NOT held_out"))
    ).drop("text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard_components(read_corpus_table(spark, data_dir))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return each chunk's position."""
    return packing_plan(read_corpus_table(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return encode_texts(
        docs, ByteLevelBpe(get_tokenizer_path("byte_bpe_50k.json")), decode_again=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token ids with a checksum."""
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning it across all cores if it is too small to use them as stored."""
    df = read_parquet_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_input_bytes(df) < cores * _BYTES_PER_CORE
        else df
    )
