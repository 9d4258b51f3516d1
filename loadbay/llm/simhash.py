"""Near-duplicate detection with SimHash and a byte-position inverted index.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight
bytes. An inverted index from (position, byte) to fingerprints counts the matching bytes of each pair;
only pairs that reach that minimum are compared bit by bit.

A single global index would have 2,048 posting lists that grow with the corpus, and a quadratic number of
pairs to count, so the index is partitioned into buckets (the ``cell`` column). For a matching pair, one half of
the fingerprint must contain at least half of the shared bytes. Each fingerprint therefore goes to one bucket per
such combination of bytes, and the bucket indexes the remaining positions. Fingerprints are deduplicated first,
and skewed buckets are split into tiles that run in separate tasks. None of these steps loses a match.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError
from loadbay.llm.batches import concat_ranges
from loadbay.llm.corpus import keep_first_per_group, row_digest, text_bytes
from loadbay.operators.components import connected_components
from loadbay.operators.joins import lookup
from loadbay.sources.scratch import materialize

SEED = 42
BLOCK_ROWS = 512

_VOTE_BATCH_SIZE = 2**16 - 1


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_digest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(hashes, _VOTE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of ``text`` as a signed long: a bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, with A-Z lower-cased. Repeated shingles count each time. A text
    with fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise InvalidArgumentError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text_bytes())


def _build_bucket_masks(shared_bytes: int) -> list[int]:
    """Build byte masks such that two fingerprints with ``shared_bytes`` matching bytes are equal under at least one."""
    subsets = [
        subset
        for half in (range(4), range(4, 8))
        for subset in combinations(half, (shared_bytes + 1) // 2)
    ]
    return [
        int.from_bytes(
            bytes(255 * (position in subset) for position in range(8)), signed=True
        )
        for subset in subsets
    ]


def _assign_tiles(
    fingerprints: DataFrame, shared_bytes: int, block_rows: int
) -> DataFrame:
    """Assign fingerprints to tiles: a whole bucket or, for skewed buckets, a pair of blocks of about ``block_rows`` each."""
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in _build_bucket_masks(shared_bytes))
    )
    buckets = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    buckets = buckets.withColumn("cell", F.col("fingerprint").bitwiseAND(F.col("mask")))
    skewed_buckets = (
        buckets.groupBy("mask", "cell").count().filter(F.col("count") > 2 * block_rows)
    )
    skewed_buckets = skewed_buckets.select(
        "mask", "cell", F.ceil(F.col("count") / block_rows).alias("blocks")
    )

    num_blocks = F.coalesce("blocks", F.lit(2))
    block_id = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    paired = lookup(buckets, materialize(skewed_buckets), ["mask", "cell"]).withColumn(
        "own", block_id
    )
    paired = paired.withColumn(
        "other",
        F.explode(F.array_remove(F.sequence(F.lit(0), num_blocks - 1), F.col("own"))),
    )
    tile_id = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    return paired.select("mask", tile_id.alias("tile"), "fingerprint")


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[np.ndarray]:
    """Rebatch sorted (mask, tile, fingerprint) rows into matrices of about ``batch_size`` rows without splitting tiles."""
    buffer = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.column_stack([values.to_numpy() for values in batch.columns])
        for start in range(0, len(rows), batch_size):
            buffer = np.concatenate([buffer, rows[start : start + batch_size]])
            in_last_tile = (buffer[:, :2] == buffer[-1, :2]).all(axis=1)
            if not in_last_tile.all():
                yield buffer[~in_last_tile]
            buffer = buffer[in_last_tile]
    if len(buffer):
        yield buffer


def _find_candidate_pairs(
    rows: np.ndarray, shared_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of rows that are in the same tile and match in at least ``shared_bytes`` byte positions."""
    tile_ids = np.concatenate(
        [[0], np.cumsum((rows[1:, :2] != rows[:-1, :2]).any(axis=1))]
    )
    mask_bytes, hash_bytes = (
        np.ascontiguousarray(rows[:, i]).view(np.uint8).reshape(-1, 8) for i in (0, 2)
    )
    known_matches = np.minimum(np.count_nonzero(mask_bytes[0]), shared_bytes - 1)
    # Sharing a bucket guarantees ``known_matches`` matching bytes, so index only the remaining positions.
    row_indices, positions = np.nonzero((mask_bytes == 0) | (known_matches == 0))
    terms = (
        tile_ids[row_indices] << 11
        | positions << 8
        | hash_bytes[row_indices, positions]
    )
    order = np.argsort(terms, kind="stable")
    terms, postings = terms[order], row_indices[order]

    next_indices = np.arange(1, len(terms) + 1)
    pair_counts = np.searchsorted(terms, terms, side="right") - next_indices
    left = np.repeat(postings, pair_counts)
    right = postings[np.repeat(next_indices, pair_counts) + concat_ranges(pair_counts)]
    pairs, match_counts = np.unique(left * len(rows) + right, return_counts=True)
    return np.divmod(pairs[known_matches + match_counts >= shared_bytes], len(rows))


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs and yield a spanning forest, which has fewer edges than the tile has rows."""
    for rows in _rebatch_by_tile(batches, 2 * block_rows):
        fingerprints = rows[:, 2]
        left, right = _find_candidate_pairs(rows, 8 - max_distance)
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = fingerprints[
            _find_component_roots(len(rows), left[is_match], right[is_match])
        ]
        if (has_parent := roots != fingerprints).any():
            yield pa.record_batch(
                {"high": fingerprints[has_parent], "low": roots[has_parent]}
            )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``root``, the smallest ``fingerprint`` in each row's component, connecting pairs within ``max_distance`` bits."""
    if not 0 <= max_distance < 8:
        raise InvalidArgumentError("bytes can vouch only for a distance of 0 to 7 bits")
    tiles = _assign_tiles(
        fingerprints.select("fingerprint").distinct(), 8 - max_distance, block_rows
    )
    tiles = tiles.repartition("mask", "tile").sortWithinPartitions(
        "mask", "tile", "fingerprint"
    )
    build_edges = partial(
        _build_spanning_edges, max_distance=max_distance, block_rows=block_rows
    )
    roots = connected_components(tiles.mapInArrow(build_edges, "high long, low long"))
    joined = lookup(fingerprints.drop("root"), roots, {"node": F.col("fingerprint")})
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` in hex and ``component_id``, the smallest id in the connected component.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Sharing an id does
    not by itself connect two rows. A group whose ids are all null has a null ``component_id``.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    members = group_fingerprints(fingerprints, max_distance)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return lookup(members, component_ids, ["root"]).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the row with the smallest id in each near-duplicate group, unchanged. Ties keep exactly one row."""
    fingerprints = docs.select(
        "doc_id",
        row_digest(docs).alias("digest"),
        fingerprint(shingle_words).alias("fingerprint"),
    )
    return keep_first_per_group(
        docs, group_fingerprints(materialize(fingerprints), max_distance), "root"
    )
