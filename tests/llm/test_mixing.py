from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError
from loadbay.llm import jobs, mixing
from loadbay.llm.numbering import with_group_row_number
from tests.llm.corpora import (
    documents,
    sort_records,
    make_edge_case_records,
    with_conflicting_columns,
)
from tests.support import data_dir, rows


def assert_proportional_to_weights(source_order, weights):
    slot_counts = Counter()
    period = sum(weights.values())
    for num_slots, source in enumerate(source_order, start=1):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] * period - weight * num_slots) < period
            for name, weight in weights.items()
        )


def make_source_documents(spark, **sizes):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    return documents(
        spark,
        [(n, f"text {n}", name) for n, name in enumerate(sources)],
        ", source string",
    )


@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_every_schedule_prefix_is_within_one_block_of_weights(weights):
    assert_proportional_to_weights(
        [source_index for source_index, _, _ in mixing.schedule_pfair_period(weights)]
        * 2,
        dict(enumerate(weights)),
    )


def test_schedules_earliest_deadline_first_until_a_source_is_exhausted(spark):
    weights = {"hot": 50, "mid": 30, "rare": 20}
    docs = make_source_documents(spark, hot=3000, mid=400, rare=202, unwanted=9)
    schedule = mixing.build_mixing_schedule(docs, weights, block_rows=4)
    assert schedule.count() == docs.count()
    blocks = rows(
        schedule.filter("selected")
        .groupBy("slot", "source", "release", "deadline")
        .count()
    )
    assert [slot for slot, *_ in blocks] == list(range(len(blocks)))
    assert_proportional_to_weights([source for _, source, *_ in blocks], weights)
    for slot, _, release, deadline, _ in blocks:
        assert (
            release
            <= slot
            < deadline
            == min(
                other_deadline
                for _, _, other_release, other_deadline, _ in blocks[slot:]
                if other_release <= slot
            )
        )
    assert sum(size for _, source, *_, size in blocks if source == "rare") == 202
    assert Counter(size for *_, size in blocks) == {4: len(blocks) - 1, 2: 1}


def test_mix_follows_schedule_order_regardless_of_partitioning(spark):
    docs = make_source_documents(spark, a=100, b=100)
    weights = {"a": 1, "b": 3}
    selected = mixing.build_mixing_schedule(docs, weights).filter("selected")
    expected = [doc_id for _, doc_id in rows(selected, "position", "doc_id")]
    assert [
        row.doc_id for row in mixing.mix_sources(docs.repartition(7), weights).collect()
    ] == expected


def test_mix_preserves_edge_case_rows(spark):
    records = [
        (*record, [None, "a", "b", "a"][n % 4])
        for n, record in enumerate(make_edge_case_records())
    ] * 2
    docs = with_conflicting_columns(documents(spark, records, ", source string"))
    mixed = mixing.mix_sources(docs, {"a": 1, None: 1}, block_rows=1)
    assert mixed.columns == docs.columns
    assert rows(mixed, "doc_id", "text", "source") == sort_records(records)


def test_duplicate_rows_are_emitted_only_as_often_as_scheduled(spark):
    docs = documents(
        spark,
        [(1, "same", "a")] * 9 + [(2, "x", "b"), (3, "y", "b")],
        ", source string",
    )
    mixed = mixing.mix_sources(docs, {"a": 1, "b": 1}, block_rows=1)
    assert "".join(row.source for row in mixed.collect()) == "ababa"


def test_temperature_weights_pool_small_sources(spark):
    docs = make_source_documents(spark, a=900, b=400, c=60, d=40)
    assert mixing.compute_temperature_weights(docs, min_share=0.1, resolution=60) == {
        "a": 30,
        "b": 20,
        None: 10,
    }


def test_single_document_source_does_not_truncate_mix(spark):
    docs = make_source_documents(spark, a=6000, b=6000, stray=1)
    assert (
        mixing.mix_sources(docs, mixing.compute_temperature_weights(docs)).count()
        > 11_900
    )


@pytest.mark.parametrize(
    ("name", "size"),
    [(None, 2), (None, 100), ("rare", 100), ("rare", 600), ("rare", 5000)],
)
def test_tiny_source_is_included_without_truncating_multi_period_mix(spark, name, size):
    source = F.when(F.col("id") < size, F.lit(name)).otherwise(
        (F.col("id") % 20).cast("string")
    )
    docs = (
        spark.range(size + 300_000)
        .select("id", F.lit("text"), source)
        .toDF("doc_id", "text", "source")
    )
    selected = mixing.build_mixing_schedule(
        docs, mixing.compute_temperature_weights(docs)
    ).filter("selected")
    selected_counts = dict(rows(selected.groupBy(F.col("doc_id") < size).count()))
    assert selected_counts == {
        False: pytest.approx(300_000, rel=0.002),
        True: pytest.approx(size, rel=0.002),
    }


def test_tiny_sources_do_not_affect_other_weights(spark):
    docs = make_source_documents(spark, a=3600, b=900, tiny=16, stray=2)
    assert mixing.compute_temperature_weights(docs, resolution=300) == {
        "a": 200,
        None: 102,
    }
    null_source_docs = docs.withColumn("source", F.nullif("source", F.lit("a")))
    assert mixing.compute_temperature_weights(null_source_docs, resolution=300) == {
        "b": 100,
        None: 201,
    }


def test_mix_ends_at_first_slot_of_missing_source(spark):
    schedule = mixing.build_mixing_schedule(
        make_source_documents(spark, a=50, b=5), {"a": 2, "b": 0, "c": 1}, block_rows=1
    )
    assert rows(schedule.filter("selected"), "slot", "source") == [(0, "a"), (1, "a")]


def test_job_reports_every_document(spark):
    assert jobs.source_mix(spark, data_dir("sf0.001")).count() == 200


def test_row_numbers_are_contiguous_for_skewed_group_with_ties(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tied_df = spark.range(3000).select(
        F.when(F.col("id") < 100, "small").alias("group"), F.lit(1).alias("tie")
    )
    numbered = rows(
        with_group_row_number(tied_df, "group", ["tie"], "no"), "group", "no"
    )
    assert numbered == [
        *(("small", n) for n in range(100)),
        *((None, n) for n in range(2900)),
    ]


def test_empty_input(spark):
    docs = make_source_documents(spark)
    assert (
        rows(mixing.mix_sources(docs, mixing.compute_temperature_weights(docs))) == []
    )


@pytest.mark.parametrize("weights", [{"a": -1}, {"a": 0.5}, {"a": 1, "b": 10**7}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(InvalidArgumentError):
        mixing.build_mixing_schedule(make_source_documents(spark), weights)
