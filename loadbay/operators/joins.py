"""Join strategies for skewed join keys."""

import itertools
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.names import column

BLOCK_ROWS = 1_000

_join_counter = itertools.count()


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, Column],
    how: str = "left",
    null_matches: Collection[str] = (),
) -> DataFrame:
    """Add the non-key columns of ``lookup_df``, which has few rows per key, to ``df``, which may be skewed.

    ``on`` lists the shared join keys, or maps the key columns of ``lookup_df`` to expressions over
    ``df``. Only the keys in ``null_matches`` use null-safe equality.

    Spark broadcasts the lookup table when its runtime size allows. Otherwise adaptive query execution
    (AQE) splits skewed partitions, unless the join shares its partitioning with an adjacent operator. A dummy
    join key, which is always 0 but cannot be constant-folded, forces dedicated shuffles for the join.
    """
    key_exprs = on if isinstance(on, Mapping) else {name: column(name) for name in on}
    key_aliases = {name: f"_key_{i}" for i, name in enumerate(key_exprs)}
    first_key = next(iter(key_exprs))
    join_id = F.lit(next(_join_counter))
    condition = (
        F.hash(key_exprs[first_key], join_id) % 1
        == F.hash(key_aliases[first_key], join_id) % 1
    )
    for name, left_key in key_exprs.items():
        right_key = F.col(key_aliases[name])
        condition &= (
            left_key.eqNullSafe(right_key)
            if name in null_matches
            else left_key == right_key
        )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def blocked_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salted to spread the output across tasks; ``left`` rows must be distinct.

    AQE sees only input sizes, so it misses a key that is small on both sides but huge in the
    output. Each key's left rows are hashed into blocks of about ``block_rows``, which are assigned
    to consecutive partitions, and its right rows are replicated to each of those partitions.
    """
    on = list(on)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = left.groupBy(on).count().filter(F.col("count") > block_rows)
    hot_keys = hot_keys.select(
        *on,
        F.least(F.ceil(F.col("count") / block_rows), F.lit(num_partitions)).alias(
            "_blocks"
        ),
    )
    num_blocks = F.coalesce("_blocks", F.lit(1))

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        partition_id = F.pmod(
            F.hash(*on) + F.col("_block"), F.lit(num_partitions)
        ).cast("int")
        salted = (
            lookup(df, hot_keys, on)
            .withColumn("_block", salt)
            .withColumn("_task", partition_id)
        )
        return salted.drop("_blocks", "_block").repartitionById(num_partitions, "_task")

    salted_left = repartition_with_salt(
        left, F.pmod(F.xxhash64(*left.columns), num_blocks)
    )
    replicated_right = repartition_with_salt(
        right, F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    return salted_left.join(replicated_right, [*on, "_task"]).drop("_task")
