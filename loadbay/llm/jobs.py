"""Preconfigured corpus jobs. Each is a function of ``(spark, data_dir)`` that processes full tables.

A job runs an operator with fixed parameters and replaces large outputs, such as texts and token ids, with digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm import (
    byte_bpe,
    exact_dedup,
    language_model,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
    url_filter,
)
from loadbay.llm.url_filter import UrlRule
from loadbay.sources.tables import read_table

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    return simhash.find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on a 6/7 split. Null ids are not held out."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    ).eqNullSafe(2)
    model = language_model.train_language_model(docs.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scores_df = language_model.score_documents(docs, model).withColumn(
        "held_out", is_held_out
    )
    return scores_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, with per-language thresholds validated on labels."""
    quality_df = quality.evaluate_quality(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels"),
        stratum="lang",
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", broken_rules)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    encoded_df = byte_bpe.encode_documents(
        _read_documents(spark, data_dir), byte_bpe.read_vocabulary(), verify=True
    )
    digests = [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return encoded_df.select("doc_id", "n_tokens", *digests)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents, keeping them only in the one with the largest id."""
    deduped_df = line_dedup.drop_repeated_lines(
        _read_documents(spark, data_dir), min_chars=40, min_documents=5, keep="largest"
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalization, and whether it is kept."""
    return exact_dedup.find_exact_duplicate_groups(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a classifier trained on the URLs they match."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(pages_df, URL_RULES).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that weights sources by the square root of their size."""
    docs = _read_documents(spark, data_dir)
    return mixing.build_mixing_schedule(docs, mixing.compute_temperature_weights(docs))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's record size, its shard and slot among 40 key-based shards, and its shard among 41."""
    tree = sharding.build_uniform_tree(NUM_SHARDS)
    return sharding.build_shard_manifest(
        _read_documents(spark, data_dir), tree, next_tree=sharding.add_shard(tree)
    ).select(
        "doc_id",
        (F.col("text_bytes") + RECORD_HEADER_BYTES).alias("size"),
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        F.col("next_shard").alias("grown_shard"),
        "region",
        "rack",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern matches."""
    pattern_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
