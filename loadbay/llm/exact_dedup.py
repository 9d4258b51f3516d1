"""Exact deduplication by deterministic block naming (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks and dictionary-encoded: distinct blocks are sorted and numbered, and
each block is replaced by its id (``name``). Adjacent ids are then paired and encoded in the same way, level
by level, until each text is a single id. Two texts are equal if and only if they reduce to the same id at
the same level. Ids are assigned by comparing values, so hash collisions cannot merge different texts.

Each distinct block is shuffled once. Later stages shuffle only integers and row keys.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError
from loadbay.llm.corpus import (
    WHITESPACE_PATTERN,
    keep_first_per_group,
    row_digest,
    text_or_empty,
)
from loadbay.operators.joins import lookup
from loadbay.sources.scratch import materialize, materialize_with_metrics

BLOCK_CHARS = 2048


def normalize_whitespace() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space. The pattern skips single spaces."""
    return F.regexp_replace(
        text_or_empty(), rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<! ))", " "
    )


def _locator(block: Column) -> Column:
    """Hash a block to a compact dictionary join key, used unless it collides with another block's hash."""
    return F.xxhash64(block)


def _build_value_dictionary(rows: DataFrame, *value_cols: str) -> DataFrame:
    """Assign a unique id (``name``) to each distinct value. Sorting keeps ids deterministic across task retries."""
    sorted_values = (
        rows.select(*value_cols).distinct().sortWithinPartitions(*value_cols)
    )
    return sorted_values.withColumn("name", F.monotonically_increasing_id())


def _blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """Explode texts into blocks with an index (``place``) and count (``width``). Empty text yields one empty block."""
    normalized = F.explode(F.array(normalize_whitespace()))
    texts = docs.select(
        "doc_id", row_digest(docs).alias("digest"), normalized.alias("normal")
    )
    block_array = F.regexp_extract_all(
        "normal", F.lit(rf"(?s).{{1,{block_chars}}}+|\A\z"), 0
    )
    doc_key = F.struct(
        "doc_id", "digest", F.unhex(F.sha2("normal", 256)).alias("text_sha256")
    )
    split_texts = texts.select(
        doc_key.alias("doc"), block_array.alias("blocks")
    ).withColumn("width", F.size("blocks"))
    return split_texts.select(
        "doc", "width", F.posexplode("blocks").alias("place", "block")
    )


def _dictionary_encode_blocks(blocks: DataFrame) -> DataFrame:
    """Replace ``block`` with its id (``name``). Blocks with colliding hashes are joined on content instead."""
    dictionary = _build_value_dictionary(blocks, "block").select(
        _locator(F.col("block")).alias("locator"), "name"
    )
    dictionary = dictionary.groupBy("locator").agg(
        F.min("name").alias("name"), (F.count("*") > 1).alias("shared")
    )
    dictionary, metrics = materialize_with_metrics(
        dictionary, shared=F.count_if("shared")
    )

    hashed = blocks.withColumn("locator", _locator(F.col("block")))
    encoded = lookup(
        hashed.drop("block"), dictionary.filter(~F.col("shared")), ["locator"], "inner"
    )
    if metrics["shared"]:
        collisions = materialize(
            lookup(hashed, dictionary.filter("shared"), ["locator"], "left_semi")
        )
        collision_dictionary = _build_value_dictionary(collisions, "block").withColumn(
            "name", -1 - F.col("name")
        )
        encoded = encoded.unionByName(
            lookup(collisions, collision_dictionary, ["block"]),
            allowMissingColumns=True,
        )
    return encoded.select(
        "doc", "width", "place", "name", F.lit(1).cast("long").alias("copies")
    )


def _dictionary_encode_pairs(names: DataFrame) -> DataFrame:
    """Encode adjacent id pairs, halving the number of ids per text. A trailing unpaired id is paired with null."""
    is_left = F.col("place") % 2 == 0
    next_level_cols = [
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("place", 1).alias("place"),
    ]
    pairs = names.groupBy("doc", *next_level_cols).agg(
        F.min(F.when(is_left, F.col("name"))).alias("left"),
        F.min(F.when(~is_left, F.col("name"))).alias("right"),
        F.sum(F.when(is_left, F.col("copies"))).alias("copies"),
    )
    encoded = lookup(
        pairs,
        _build_value_dictionary(pairs, "left", "right"),
        ["left", "right"],
        null_matches=["right"],
    )
    return encoded.drop("left", "right")


def assign_text_ids(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``text_sha256``, and the ``level`` and ``name`` identifying its text.

    Text ids are not comparable across calls.
    """
    if block_chars < 1:
        raise InvalidArgumentError("a block needs at least one character")
    encoded = _dictionary_encode_blocks(_blocks(docs, block_chars))
    completed_dfs = []
    for level in itertools.count():
        encoded, metrics = materialize_with_metrics(
            encoded, unfinished=F.count_if(F.col("width") > 1)
        )
        completed_dfs.append(
            encoded.filter(F.col("width") == 1).withColumn("level", F.lit(level))
        )
        if not metrics["unfinished"]:
            break
        encoded = _dictionary_encode_pairs(encoded.filter(F.col("width") > 1))
    return _replicate_rows(reduce(DataFrame.unionByName, completed_dfs)).select(
        "doc.*", "level", "name"
    )


def _replicate_rows(rows: DataFrame, batch_size: int = 10_000) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two stages to limit array size for large groups."""
    batches = rows.withColumn(
        "done", F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(batch_size)))
    )
    copies_in_batch = F.least(F.col("copies") - F.col("done"), F.lit(batch_size))
    return batches.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), copies_in_batch))
    )


def find_exact_duplicate_groups(
    docs: DataFrame, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Report ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256``.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; null is treated
    as empty. ``keep_id`` is the group's smallest id, or null if all its ids are null. ``kept`` flags every row with
    that id, including duplicate rows; ``group_size`` counts all rows.
    """
    members = assign_text_ids(docs.select("doc_id", "text"), block_chars)
    groups = members.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return lookup(members, groups, ["level", "name"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row with the smallest id unchanged. Ties keep exactly one row."""
    return keep_first_per_group(
        docs, assign_text_ids(docs, block_chars), "level", "name"
    )
