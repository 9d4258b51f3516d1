"""Data dictionary search by column name.

The dictionary consists of two tables: ``columns`` with one row per column of each relation (a table
or view), and ``objects`` with the type, status and comments of every named object.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError
from loadbay.functions.names import normalize_identifier
from loadbay.operators.joins import blocked_join, lookup
from loadbay.operators.timeline import Timeline, total
from loadbay.sources.scratch import materialize
from loadbay.sources.tables import CONF_KEY, RELATION_KEY


def filter_local_objects(objects_df: DataFrame) -> DataFrame:
    """Return the objects in the local database, excluding those accessed through a database link."""
    return objects_df.filter(F.col("db_link").isNull())


def filter_visible_columns(columns: DataFrame) -> DataFrame:
    """Return the columns that are not hidden from queries."""
    return columns.filter(F.col("hidden_column") == "NO")


def find_tables(
    columns: DataFrame,
    objects_df: DataFrame,
    names: Sequence[str],
    owner: str | None = None,
    prefix: str | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Find the local tables and views that contain all the named columns.

    Names are trimmed and upper-cased unless double-quoted. ``prefix`` is matched literally. A
    ``kind`` that starts with V selects views, and any other string selects tables.
    """
    if isinstance(names, str) or not names:
        raise InvalidArgumentError("give a list of at least one column name")
    required_columns = sorted({normalize_identifier(name) for name in names})
    table_types = (
        ["TABLE", "VIEW"]
        if kind is None
        else ["VIEW" if normalize_identifier(kind).startswith("V") else "TABLE"]
    )
    in_scope = F.lit(True)
    if owner is not None:
        in_scope &= F.col("owner") == normalize_identifier(owner)
    if prefix is not None:
        in_scope &= F.col("table_name").startswith(normalize_identifier(prefix))

    matches_df = (
        columns.filter(in_scope & F.col("column_name").isin(required_columns))
        .groupBy(RELATION_KEY)
        .count()
    )
    relations_df = filter_local_objects(objects_df).withColumnsRenamed(
        {"object_name": "table_name", "object_type": "table_type"}
    )
    return (
        relations_df.filter(in_scope & F.col("table_type").isin(table_types))
        .groupBy(*RELATION_KEY, "table_type")
        .agg(F.min("comments").alias("comments"))
        .join(
            matches_df.filter(F.col("count") == len(required_columns)),
            RELATION_KEY,
            "left_semi",
        )
    )


def _get_distinct_column_sets(columns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate relations by their set of visible column names, so each set is processed only once.

    Returns each relation with its ``set_id``, and each set's column names with their frequency ``rank``
    (0 for the rarest). The ID is a struct of aggregates, so no task has to collect a relation's names:
    the ``size``, a 128-bit order-independent hash, and a ``mask`` in which each name sets one bit.
    A bit set in only one of two masks proves that its set contains a name missing from the other.
    """
    names_df = filter_visible_columns(columns).select(*RELATION_KEY, "column_name")
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "column_name")).alias(f"hash{seed}")
        for seed in (1, 2)
    )
    mask = F.bit_or(F.expr("shiftleft(1L, pmod(hash(column_name), 64))")).alias("mask")
    set_id = F.struct(F.count("*").alias("size"), *hashes, mask).alias("set_id")
    relations_df = materialize(names_df.groupBy(RELATION_KEY).agg(set_id))
    canonical_df = relations_df.groupBy("set_id").agg(
        F.min(F.struct(RELATION_KEY)).alias("example")
    )
    frequencies_df = names_df.groupBy("column_name").agg(
        F.count("*").alias("popularity")
    )
    members_df = lookup(
        names_df, canonical_df.select("set_id", "example.*"), RELATION_KEY, "inner"
    ).drop(*RELATION_KEY)
    members_df = materialize(
        lookup(members_df, frequencies_df, ["column_name"], "inner")
    )
    ranked = Timeline.of(members_df, ["set_id"], ["popularity", "column_name"]).before(
        rank=total(F.lit(1))
    )
    ranked = (
        ranked.to_frame()
        .fillna({"rank": 0})
        .select("set_id", "column_name", "rank", "popularity")
    )
    return relations_df, materialize(ranked)


def _alias_join_side(members_df: DataFrame, side: str) -> DataFrame:
    return members_df.select(
        F.col("set_id").alias(side), "column_name", F.col("rank").alias(f"rank_{side}")
    )


def _count_shared_columns(candidates_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Add ``num_shared``, the exact intersection size, to distinct pairs of column sets ``a`` and ``b``."""
    names_df = lookup(candidates_df, _alias_join_side(members_df, "a"), ["a"], "inner")
    shared_df = lookup(
        names_df, _alias_join_side(members_df, "b"), ["b", "column_name"], "left_semi"
    )
    return shared_df.groupBy("a", "b").agg(F.count("*").alias("num_shared"))


def find_sources_for_targets(conf_df: DataFrame, columns: DataFrame) -> DataFrame:
    """Find candidate sources for each configured target: other relations that contain all its columns.

    A candidate must contain the target's rarest column, so only relations that do are compared.
    """
    relations_df, members_df = _get_distinct_column_sets(columns)
    target_join_keys = {
        "owner": F.upper("target_own"),
        "table_name": F.upper("target_obj"),
    }
    entries_df = (
        conf_df.withColumns(target_join_keys)
        .join(relations_df, RELATION_KEY)
        .withColumnRenamed("set_id", "a")
    )
    entries_df = entries_df.select(
        *CONF_KEY, "source_db", "source_own", "source_obj", "a"
    )

    rarest_df = _alias_join_side(members_df.filter(F.col("rank") == 0), "a").join(
        entries_df.select("a").distinct(), "a"
    )
    candidates_df = blocked_join(
        rarest_df, _alias_join_side(members_df, "b"), ["column_name"]
    )
    is_mask_subset = F.col("a.mask").bitwiseAND(F.col("b.mask")) == F.col("a.mask")
    candidates_df = candidates_df.filter(
        is_mask_subset & (F.col("b.size") >= F.col("a.size"))
    ).select("a", "b")
    supersets_df = _count_shared_columns(candidates_df, members_df).filter(
        F.col("num_shared") == F.col("a.size")
    )
    sources_df = lookup(
        relations_df.withColumnRenamed("set_id", "b"), supersets_df, ["b"], "inner"
    )

    def matches_relation(owner: str, name: str) -> Column:
        return (F.upper(owner) == F.col("owner")) & (
            F.upper(name) == F.col("table_name")
        )

    pairs_df = blocked_join(entries_df, sources_df, ["a"]).filter(
        ~matches_relation("target_own", "target_obj")
    )
    return pairs_df.select(
        *CONF_KEY,
        *RELATION_KEY,
        (F.col("b.size") - F.col("a.size")).alias("extra_columns"),
        (
            F.col("source_db").isNull() & matches_relation("source_own", "source_obj")
        ).alias("is_configured"),
    )


def _meets_min_ratio(
    numerator: Column, min_ratio: Fraction, denominator: Column
) -> Column:
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


def find_similar_tables(columns: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find all pairs of relations whose column names have a Jaccard similarity of at least ``threshold``.

    Prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008)
    has no false negatives: two similar sets must share one of their few rarest names, so very common
    names seldom generate candidate pairs.
    """
    if not 0 < threshold <= 1:
        raise InvalidArgumentError(
            f"the threshold must be above 0 and at most 1, not >>{threshold}<<"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    min_overlap_ratio = min_jaccard / (1 + min_jaccard)
    relations_df, members_df = _get_distinct_column_sets(columns)

    # ``a`` is the larger set of a pair. Overlap is bounded by the names remaining from the first shared one.
    size = F.col("set_id.size")
    remaining = F.col("set_id.size") - F.col("rank")
    shared_members_df = members_df.filter(F.col("popularity") > 1)
    prefix_a_df = _alias_join_side(
        shared_members_df.filter(_meets_min_ratio(remaining, min_jaccard, size)), "a"
    )
    prefix_b_df = _alias_join_side(
        shared_members_df.filter(
            _meets_min_ratio(remaining, 2 * min_overlap_ratio, size)
        ),
        "b",
    )
    total_size = F.col("a.size") + F.col("b.size")
    mask_distance = F.bit_count(F.col("a.mask").bitwiseXOR(F.col("b.mask")))
    max_overlap = F.least(
        F.col("a.size") - F.col("rank_a"),
        F.col("b.size") - F.col("rank_b"),
        (total_size - mask_distance) / 2,
    )
    candidates_df = blocked_join(prefix_a_df, prefix_b_df, ["column_name"])
    candidates_df = candidates_df.filter(
        (F.col("a") > F.col("b"))
        & _meets_min_ratio(max_overlap, min_overlap_ratio, total_size)
    )
    overlaps_df = _count_shared_columns(
        candidates_df.select("a", "b").distinct(), members_df
    )
    identical_df = relations_df.select(
        F.col("set_id").alias("a"), F.col("set_id").alias("b"), size.alias("num_shared")
    )
    similar_df = overlaps_df.filter(
        _meets_min_ratio(F.col("num_shared"), min_overlap_ratio, total_size)
    ).unionByName(identical_df.distinct())

    def alias_relations(side: str) -> DataFrame:
        return relations_df.select(
            F.col("set_id").alias(side), F.struct(RELATION_KEY).alias(f"holder_{side}")
        )

    pairs_df = blocked_join(
        alias_relations("b"),
        lookup(alias_relations("a"), similar_df, ["a"], "inner"),
        ["b"],
    )
    pairs_df = pairs_df.filter(
        (F.col("a") != F.col("b")) | (F.col("holder_a") < F.col("holder_b"))
    )
    relation_a = F.least("holder_a", "holder_b")
    relation_b = F.greatest("holder_a", "holder_b")
    return pairs_df.select(
        relation_a["owner"].alias("owner_a"),
        relation_a["table_name"].alias("table_a"),
        relation_b["owner"].alias("owner_b"),
        relation_b["table_name"].alias("table_b"),
        "num_shared",
        (F.col("num_shared") / (total_size - F.col("num_shared"))).alias("similarity"),
    )
