"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory. All but the last return rows
of ``docs`` unchanged, including extra columns. The first stage drops null, empty and short texts, and the second
drops duplicate rows. Null ids, languages and sources are treated as ordinary values. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm import byte_bpe, exact_dedup, mixing, quality, simhash
from loadbay.llm.corpus import text_bytes
from loadbay.sources.scratch import materialize
from loadbay.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or a threshold certified for their language."""
    return quality.drop_low_quality(
        docs, read_table(spark, sf_dir, "labels"), stratum="lang"
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster connected by SimHash Hamming distance <= 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, weighted by the square root of their size, until one is exhausted."""
    return mixing.mix_sources(docs, mixing.compute_temperature_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``; ``round_trip`` is true if the ids decode to the text."""
    encoded_df = byte_bpe.encode_documents(
        docs, byte_bpe.read_vocabulary(), verify=True
    )
    return encoded_df.withColumn("round_trip", F.col("decoded") == text_bytes()).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix),
    ("byte_bpe", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
