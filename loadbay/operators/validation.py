"""Checks for constraints that Parquet does not enforce: row-level rules, uniqueness and referential integrity."""

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.names import column
from loadbay.operators.joins import lookup
from loadbay.sources.scratch import materialize

# Named conditions that rows must satisfy. As with SQL CHECK constraints, false is a violation but null is not.
Rules = Mapping[str, Column]


def not_null(*col_names: str) -> Column:
    """Build a rule requiring all the given columns to be non-null."""
    return reduce(operator.and_, (column(name).isNotNull() for name in col_names))


def max_bytes(limit: int, *col_names: str) -> Column:
    """Build a rule limiting each of the given columns to ``limit`` bytes of UTF-8."""
    return reduce(
        operator.and_, (F.octet_length(column(name)) <= limit for name in col_names)
    )


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule a row violates, or null if there is none."""
    return F.coalesce(
        *(F.when(~rule, name) for name, rule in rules.items()),
        F.lit(None).cast("string")
    )


def check_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return each row once per rule it violates, with the ``rule_name``. Uses one scan and no shuffle."""
    violations = F.array(*(F.when(~rule, name) for name, rule in rules.items()))
    return df.withColumn("rule_name", F.explode(violations)).filter(
        F.col("rule_name").isNotNull()
    )


def check_unique(
    df: DataFrame,
    keys: Sequence[str],
    primary: bool = False,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return duplicate keys (``repeated``) and, for a primary key, keys containing nulls (``null_in_key``).

    Nulls compare as equal. ``measures`` are additional aggregates to report for each violating key.
    """
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("num_rows"), *measures)
    has_null_pk = ~not_null(*keys) & F.lit(primary)
    problem = (
        F.when(has_null_pk, "null_in_key")
        .when(F.col("num_rows") > 1, "repeated")
        .alias("problem")
    )
    return key_counts.select(*keys, problem, *key_counts.drop(*keys).columns).filter(
        F.col("problem").isNotNull()
    )


def count_violations(
    df: DataFrame, rules: Rules, unique_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the rows that violate each rule and named unique key, reporting 0 where there are none."""

    def count_struct(name: str, count: Column) -> Column:
        return F.struct(
            F.lit(name).alias("rule_name"),
            F.coalesce(count, F.lit(0)).alias("num_broken"),
        )

    counts = (
        [
            df.agg(
                F.array(
                    *(
                        count_struct(name, F.count_if(~rule))
                        for name, rule in rules.items()
                    )
                )
            )
        ]
        if rules
        else []
    )
    counts += [
        check_unique(df, keys).agg(F.array(count_struct(name, F.sum("num_rows"))))
        for name, keys in unique_keys.items()
    ]
    return reduce(DataFrame.union, counts).toDF("tallies").select(F.inline("tallies"))


@dataclass(frozen=True)
class ReferenceCheck:
    """A referential integrity check: ``table`` must have a row whose columns equal the expressions in ``on``.

    Nulls never match, except in the ``null_matches`` columns, which use null-safe equality. In the ``prefix``
    column, a value matches any reference value that starts with it. Rows for which ``when`` is not true pass.
    """

    table: DataFrame
    on: Mapping[str, Column]
    when: Column | None = None
    null_matches: Collection[str] = ()
    prefix: str | None = None
    is_prepared: bool = False

    def prepared(self) -> Self:
        """Return a copy with the reference values materialized, for reuse across batches."""
        return replace(self, table=materialize(self.known_values()), is_prepared=True)

    def known_values(self) -> DataFrame:
        """Return the distinct reference values. Prefixes are exploded so that prefix matching is an equi-join."""
        if self.is_prepared:
            return self.table
        ref_df = self.table.select(*self.on)
        if self.prefix is not None:
            lengths = F.explode(F.sequence(F.lit(0), F.length(self.prefix)))
            ref_df = ref_df.withColumn("_length", lengths).withColumn(
                self.prefix, F.left(self.prefix, "_length")
            )
        return ref_df.select(*self.on).distinct()


def with_failed_lookup(
    df: DataFrame, lookups: Mapping[str, ReferenceCheck]
) -> DataFrame:
    """Add ``failed_check``: the name of the first lookup with no match for the row, or null."""
    input_cols = [column(name) for name in df.columns]
    checked_df = df.withColumn("failed_check", F.lit(None).cast("string"))
    for name, check in lookups.items():
        ref_df = check.known_values().withColumn("_found", F.lit(True))
        is_missing = F.col("_found").isNull() & (
            F.lit(True) if check.when is None else check.when
        )
        failed_check = F.coalesce("failed_check", F.when(is_missing, name)).alias(
            "failed_check"
        )
        checked_df = lookup(
            checked_df, ref_df, check.on, null_matches=check.null_matches
        ).select(*input_cols, failed_check)
    return checked_df


def check_references(df: DataFrame, lookups: Mapping[str, ReferenceCheck]) -> DataFrame:
    """Return the rows that reference a value missing from a lookup table, with the first ``failed_check``."""
    return with_failed_lookup(df, lookups).filter(F.col("failed_check").isNotNull())


def with_verdict(
    df: DataFrame, rules: Rules, lookups: Mapping[str, ReferenceCheck], pass_label: str
) -> DataFrame:
    """Add ``verdict``: the first violated rule, else the first failed lookup, else ``pass_label``."""
    verdict = F.coalesce(
        first_failed_rule(rules), F.col("failed_check"), F.lit(pass_label)
    )
    return (
        with_failed_lookup(df, lookups)
        .withColumn("verdict", verdict)
        .drop("failed_check")
    )
