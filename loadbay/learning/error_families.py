"""Cluster errors by text similarity into families that likely share a root cause.

No patterns for names or numbers are needed, nor a preset number of clusters. Errors that share most of their
tokens are connected by an edge, and each connected component is a family. MinHash LSH finds most edges cheaply by
comparing each distinct text with one exemplar per bucket. Prefix filtering (Xiao et al., 2008) then finds all
edges between the resulting components, without comparing texts that are already connected.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.operators.components import connected_components
from loadbay.operators.joins import blocked_join, lookup
from loadbay.sources.scratch import materialize

NUM_BANDS = 16
HASHES_PER_BAND = 2


def _split_distinct_tokens(column_name: str, separator: str = r"\s+") -> Column:
    return F.array_distinct(
        F.array_remove(
            F.split(F.lower(F.coalesce(column_name, F.lit(""))), separator), ""
        )
    )


def _tokenize_error() -> Column:
    """Tokenize the error message; if it is empty, use the description words and stack frames that locate the error."""
    message_tokens = _split_distinct_tokens("message")
    location_tokens = F.array_union(
        _split_distinct_tokens("description"),
        _split_distinct_tokens("error_trace", r"\n"),
    )
    return F.when(F.size(message_tokens) > 0, message_tokens).otherwise(location_tokens)


def _get_distinct_token_sets(errors_df: DataFrame) -> DataFrame:
    """Return each distinct ``tokens`` array with its ``text_id``."""
    return errors_df.select(
        F.xxhash64(_tokenize_error()).alias("text_id"),
        _tokenize_error().alias("tokens"),
    ).distinct()


def _assign_minhash_buckets(texts_df: DataFrame) -> DataFrame:
    """Explode each text into one row per MinHash LSH ``bucket``."""

    def minhash(seed: int) -> Column:
        return F.array_min(
            F.transform("tokens", lambda token: F.xxhash64(F.lit(seed), token))
        )

    band_seeds = [
        range(band * HASHES_PER_BAND, (band + 1) * HASHES_PER_BAND)
        for band in range(NUM_BANDS)
    ]
    buckets = F.array(*(F.xxhash64(*map(minhash, seeds)) for seeds in band_seeds))
    return texts_df.withColumn("bucket", F.explode(buckets))


def _jaccard_similarity() -> Column:
    """Compute the Jaccard similarity of the ``tokens`` and ``example`` columns."""
    return F.try_divide(
        F.size(F.array_intersect("tokens", "example")),
        F.size(F.array_union("tokens", "example")),
    )


def _build_exemplar_edges(texts_df: DataFrame, min_similarity: float) -> DataFrame:
    """Build edges from each text to its buckets' exemplars (lowest ``text_id``) that meet ``min_similarity``."""
    bucketed_df = materialize(_assign_minhash_buckets(texts_df))
    exemplar = F.min(
        F.struct(F.col("text_id").alias("example_id"), F.col("tokens").alias("example"))
    )
    exemplars_df = materialize(
        bucketed_df.groupBy("bucket")
        .agg(exemplar.alias("first"))
        .select("bucket", "first.*")
    )
    candidates_df = lookup(bucketed_df, exemplars_df, ["bucket"]).filter(
        F.col("text_id") > F.col("example_id")
    )
    return (
        candidates_df.filter(_jaccard_similarity() >= min_similarity)
        .select("text_id", "example_id")
        .toDF("high", "low")
    )


def _build_cross_family_edges(texts_df: DataFrame, min_similarity: float) -> DataFrame:
    """Build edges between all families that contain similar texts, using prefix filtering.

    With tokens sorted by ascending frequency, the overlap of two texts is bounded by the shorter suffix length
    (``rest``) from their first common token. This bound prunes whole pairs of groups before any texts are compared.
    """
    tokens_df = texts_df.withColumns(
        {"size": F.size("tokens"), "token": F.explode("tokens")}
    )
    frequency_window = Window.partitionBy("text_id").orderBy(F.desc("count"), "token")
    ranked_df = lookup(tokens_df, tokens_df.groupBy("token").count(), ["token"])
    ranked_df = ranked_df.withColumn("rest", F.row_number().over(frequency_window))
    group_cols = ["token", "family_id", "size", "rest"]
    other_group_cols = ["token", "other_family_id", "other_size", "other_rest"]
    prefixes_df = materialize(
        ranked_df.filter(F.col("rest") / F.col("size") >= min_similarity).select(
            *group_cols, "tokens"
        )
    )
    groups_df = materialize(prefixes_df.select(group_cols).distinct())

    max_overlap = F.least("rest", "other_rest")
    pairs_df = blocked_join(
        groups_df, groups_df.toDF(*other_group_cols), ["token"]
    ).filter(F.col("family_id") > F.col("other_family_id"))
    pairs_df = materialize(
        pairs_df.filter(
            max_overlap / (F.col("size") + F.col("other_size") - max_overlap)
            >= min_similarity
        )
    )
    candidates_df = blocked_join(
        prefixes_df.toDF(*other_group_cols, "example"),
        materialize(blocked_join(prefixes_df, pairs_df, group_cols)),
        other_group_cols,
    )
    return (
        candidates_df.filter(_jaccard_similarity() >= min_similarity)
        .select("family_id", "other_family_id")
        .toDF("high", "low")
    )


def _merge_families(texts_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Assign each text the lowest ``family_id`` in its connected component."""
    joined_df = lookup(
        texts_df, connected_components(edges_df), {"node": F.col("family_id")}
    )
    return materialize(
        joined_df.select(
            "text_id", "tokens", F.coalesce("root", "family_id").alias("family_id")
        )
    )


@dataclass(frozen=True)
class ErrorFamilyModel:
    """An error clustering model with one ``example`` per ``bucket`` and ``family_id``.

    ``min_likeness`` is the similarity required to join a family. Each training text is also stored once with a null bucket.
    """

    examples: DataFrame

    @classmethod
    def fit(cls, errors_df: DataFrame, min_similarity: float = 0.5) -> Self:
        """Fit on all distinct error texts, so that frequent duplicates cannot crowd out rare causes."""
        texts_df = materialize(
            _get_distinct_token_sets(errors_df).withColumn(
                "family_id", F.col("text_id")
            )
        )
        texts_df = _merge_families(
            texts_df, _build_exemplar_edges(texts_df, min_similarity)
        )
        texts_df = _merge_families(
            texts_df, _build_cross_family_edges(texts_df, min_similarity)
        )
        exemplars_df = (
            _assign_minhash_buckets(texts_df)
            .groupBy("bucket", "family_id")
            .agg(F.min_by("tokens", "text_id").alias("example"))
        )
        known_df = texts_df.select("family_id", F.col("tokens").alias("example"))
        exemplars_df = exemplars_df.unionByName(known_df, allowMissingColumns=True)
        return cls(
            materialize(
                exemplars_df.withColumn("min_likeness", F.lit(float(min_similarity)))
            )
        )

    def assign(self, errors_df: DataFrame) -> DataFrame:
        """Add ``family_id`` by exact text match, falling back to the most similar exemplar, then to a new family."""
        known_df = self.examples.filter(F.isnull("bucket")).select(
            F.xxhash64("example").alias("text_id"), "family_id"
        )
        unseen_df = _get_distinct_token_sets(errors_df).join(
            known_df, "text_id", "left_anti"
        )
        matches = lookup(
            _assign_minhash_buckets(unseen_df), self.examples, ["bucket"], "inner"
        )
        matches = matches.filter(
            _jaccard_similarity() >= F.col("min_likeness")
        ).groupBy("text_id")
        best_matches_df = matches.agg(
            F.max(F.struct(_jaccard_similarity(), "family_id"))["family_id"].alias(
                "family_id"
            )
        )
        text_id = F.xxhash64(_tokenize_error())
        assigned_df = lookup(
            errors_df.drop("family_id"),
            known_df.unionByName(best_matches_df),
            {"text_id": text_id},
        )
        return assigned_df.withColumn("family_id", F.coalesce("family_id", text_id))

    def save(self, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        self.examples.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(spark.read.parquet(path))


def describe_families(assigned_df: DataFrame) -> DataFrame:
    """Add ``family_size`` and ``family_words``, the words that appear in more than half of a family's messages."""
    assigned_df = materialize(assigned_df)
    sizes_df = assigned_df.groupBy("family_id").agg(F.count("*").alias("family_size"))
    word_stats_df = (
        assigned_df.select(
            "family_id",
            F.posexplode(_split_distinct_tokens("message")).alias("place", "word"),
        )
        .groupBy("family_id", "word")
        .agg(F.count("*").alias("uses"), F.avg("place").alias("place"))
    )
    majority_word = F.when(
        2 * F.col("uses") > F.col("family_size"), F.struct("place", "word")
    )
    labels = lookup(word_stats_df, sizes_df, ["family_id"]).groupBy("family_id")
    labels = labels.agg(
        F.array_join(F.sort_array(F.collect_list(majority_word))["word"], " ").alias(
            "family_words"
        )
    )
    return lookup(
        assigned_df, sizes_df.join(labels, "family_id", "left"), ["family_id"]
    )
