"""Cross-document line deduplication, prefiltered by two Bloom filters.

A hash already in the seen-once filter is added to the seen-twice filter. Both are sharded by hash and sized from
the line count, and only 8-byte hashes are shuffled to build them. The seen-twice filter is then folded to a bounded
size and broadcast. Lines that match it are duplicate candidates: only these are shuffled, counted by exact key
and assigned an owner document, and only documents that contain them are rewritten.

The filters have no false negatives. If the folded filter is too small for a corpus, it produces more false
positives, which increases runtime but does not change the result.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError
from loadbay.llm.batches import iter_slices
from loadbay.llm.corpus import bind_once, pack_rows, unpack_rows, text_or_empty
from loadbay.operators.joins import lookup
from loadbay.sources.scratch import materialize, materialize_with_metrics

MAX_FILTER_BYTES = 32 << 20

# Each hash sets _NUM_PROBES bits of one 64-bit word, which it shares with about _HASHES_PER_WORD others.
_NUM_PROBES = 4
_HASHES_PER_WORD = 4
_WORDS_PER_SHARD = 1 << 12


def _extract_line_keys(text: bytes, min_chars: int) -> list[tuple[int, bytes]]:
    """Return (line number, key) for keys of at least ``min_chars`` code points, each of which is at most four bytes."""
    keys = enumerate(line.strip() for line in text.lower().split(b"\n"))
    return [
        (line_no, key)
        for line_no, key in keys
        if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars
    ]


def _hash_keys(keys: Iterator[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)


def _compute_bloom_probes(
    hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split hashes into a shard selector (28 bits), a word index within the shard (12 bits) and a probe bitmask."""
    masks = np.bitwise_or.reduce(
        [
            np.uint64(1) << (hashes >> np.uint64(6 * probe) & 63)
            for probe in range(_NUM_PROBES)
        ]
    )
    return (
        (hashes >> 36).astype(np.int64),
        (hashes >> 24).astype(np.int64) % _WORDS_PER_SHARD,
        masks,
    )


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct line hashes, flagging those that occur in more than one of its documents."""
    for batch in batches:
        keys = (
            key
            for text in batch.column(0)
            for key in {key for _, key in _extract_line_keys(text.as_py(), min_chars)}
        )
        hashes, doc_counts = np.unique(_hash_keys(keys), return_counts=True)
        yield pa.record_batch(
            {"hash": hashes.view(np.int64), "repeated": doc_counts > 1}
        )


def _build_filter_shard(
    shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build both Bloom filters for one shard and yield the nonzero words of the seen-twice filter."""
    seen_once, seen_twice = np.zeros((2, _WORDS_PER_SHARD), np.uint64)
    for batch in batches:
        hashes = batch["hash"].to_numpy().view(np.uint64)
        _, word_indices, masks = _compute_bloom_probes(hashes)
        _, inverse, hash_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = (
            (seen_once[word_indices] & masks == masks)
            | (hash_counts[inverse] > 1)
            | np.asarray(batch["repeated"])
        )
        np.bitwise_or.at(seen_twice, word_indices[is_repeated], masks[is_repeated])
        np.bitwise_or.at(seen_once, word_indices, masks)
    nonzero_indices = np.flatnonzero(seen_twice)
    yield pa.record_batch(
        {
            "word": shard[0].as_py() * _WORDS_PER_SHARD + nonzero_indices,
            "bits": seen_twice[nonzero_indices].view(np.int64),
        }
    )


def _build_duplicate_bloom_filter(
    texts_df: DataFrame, min_chars: int, max_bytes: int
) -> np.ndarray:
    """Build the seen-twice filter as a (shards, words) matrix, capped at ``max_bytes`` but with at least one shard."""
    hashes_df = texts_df.mapInArrow(
        partial(_hash_lines, min_chars=min_chars), "hash long, repeated boolean"
    )
    hashes_df, metrics = materialize_with_metrics(hashes_df, count=F.count("*"))
    n_shards = 1 << math.ceil(
        math.log2(max(metrics["count"] / (_HASHES_PER_WORD * _WORDS_PER_SHARD), 1))
    )
    n_folded_shards = min(
        n_shards, 1 << int(math.log2(max(max_bytes / (8 * _WORDS_PER_SHARD), 1)))
    )

    sharded_df = hashes_df.withColumn(
        "shard", F.shiftrightunsigned("hash", 36) % n_shards
    )
    words_df = sharded_df.groupBy("shard").applyInArrow(
        _build_filter_shard, "word long, bits long"
    )
    by_folded_word = words_df.groupBy(
        (F.col("word") % (n_folded_shards * _WORDS_PER_SHARD)).alias("word")
    )
    nonzero_words = by_folded_word.agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(n_folded_shards * _WORDS_PER_SHARD, np.uint64)
    bloom_filter[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter.reshape(n_folded_shards, _WORDS_PER_SHARD)


def _find_candidate_lines(
    texts: pa.Array, bloom_filter: np.ndarray, min_chars: int
) -> pa.Array:
    lines_by_doc = [_extract_line_keys(text.as_py(), min_chars) for text in texts]
    selectors, word_indices, masks = _compute_bloom_probes(
        _hash_keys(key for lines in lines_by_doc for _, key in lines)
    )
    matches = iter(
        (
            bloom_filter[selectors % len(bloom_filter), word_indices] & masks == masks
        ).tolist()
    )
    candidates = [[line for line in lines if next(matches)] for lines in lines_by_doc]
    return pa.array(
        candidates, pa.list_(pa.struct({"line_no": pa.int32(), "key": pa.binary()}))
    )


def _with_candidate_lines(
    df: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Add ``suspects``: the line number and key of each line of ``text`` that may also occur in another document."""
    text_bytes = F.col("text").cast("binary")
    filter_broadcast = df.sparkSession.sparkContext.broadcast(
        _build_duplicate_bloom_filter(
            df.select(text_bytes), min_chars, max_filter_bytes
        )
    )

    @F.arrow_udf("array<struct<line_no: int, key: binary>>")
    def find_candidates_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _find_candidate_lines(texts, filter_broadcast.value, min_chars)
            for batch in batches
            for texts in iter_slices(batch)
        )

    return df.withColumn(
        "suspects", F.explode(F.array(find_candidates_udf(text_bytes)))
    )


def _find_lines_to_drop(
    candidate_docs_df: DataFrame, min_documents: int, keep: str
) -> DataFrame:
    """Verify candidate lines by exact key and return ``doc_id``, ``digest`` and the ``dropped`` line numbers."""
    candidate_lines_df = materialize(
        candidate_docs_df.select("doc_id", "digest", F.inline("suspects"))
    )
    docs_by_key = candidate_lines_df.select("key", "doc_id").distinct().groupBy("key")
    owner_id = F.max("doc_id") if keep == "largest" else F.min("doc_id")
    key_stats_df = docs_by_key.agg(
        F.count("*").alias("documents"), owner_id.alias("owner")
    )
    duplicates_df = lookup(
        candidate_lines_df,
        key_stats_df.filter(F.col("documents") >= min_documents),
        ["key"],
        "inner",
    )
    to_drop_df = duplicates_df.filter(~F.col("doc_id").eqNullSafe(F.col("owner")))
    return to_drop_df.groupBy("doc_id", "digest").agg(
        F.collect_set("line_no").alias("dropped")
    )


def _remove_lines(lines: Column, dropped_line_nos: Column) -> Column:
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_line_nos
    )
    return F.concat_ws(
        "\n", F.transform(retained_line_nos, lambda line_no: lines[line_no])
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: str = "smallest",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Deduplicate lines of ``text`` across documents, and add ``n_lines`` (the original count) and ``n_dropped``.

    Texts are split on line feeds; a null or empty text counts as one empty line and is returned empty. A line's key
    is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least ``min_chars`` code points
    and occurs under at least ``min_documents`` distinct ids, its lines are dropped from every document except the
    one with the ``keep`` ("smallest" or "largest") id among them. Rows with the same id, including null,
    count as one document.
    """
    if min_documents < 2 or keep not in ("smallest", "largest"):
        raise InvalidArgumentError(
            "a repeat needs two documents or more, and keep must be smallest or largest"
        )
    annotated_df = _with_candidate_lines(
        pack_rows(docs, F.col("doc_id"), text_or_empty().alias("text")),
        min_chars,
        max_filter_bytes,
    )
    lines = F.split("text", "\n")
    annotated_df = annotated_df.withColumn("n_lines", F.size(lines).cast("long"))
    unchanged_df = annotated_df.filter(F.size("suspects") == 0).withColumn(
        "n_dropped", F.lit(0).cast("long")
    )
    candidate_docs_df = annotated_df.filter(F.size("suspects") > 0).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )

    to_drop_df = _find_lines_to_drop(candidate_docs_df, min_documents, keep)
    dropped_line_nos = F.coalesce("dropped", F.array().cast("array<int>"))
    deduped_df = lookup(
        candidate_docs_df, to_drop_df, ["digest", "doc_id"], null_matches=["doc_id"]
    ).withColumns(
        {
            "text": bind_once(
                lines, lambda bound_lines: _remove_lines(bound_lines, dropped_line_nos)
            ),
            "n_dropped": F.size(dropped_line_nos).cast("long"),
        }
    )
    output_cols = ["text", "n_lines", "n_dropped"]
    return unpack_rows(unchanged_df, *output_cols).union(
        unpack_rows(deduped_df, *output_cols)
    )
