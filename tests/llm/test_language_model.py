import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loadbay.llm import batches, jobs, language_model
from loadbay.llm.language_model import (
    ModelSettings,
    score_documents,
    train_language_model,
)
from tests.llm.corpora import (
    ascii_lower,
    documents,
    sort_records,
    make_edge_case_records,
    read_records,
    with_conflicting_columns,
    split_words,
)
from tests.support import data_dir, rows

BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score"]


def tokenize_text(text):
    return [*split_words(ascii_lower(text)), None]


def assert_unigram_scores(actual, train_records, records):
    counts = Counter(
        token for _, text in train_records for token in tokenize_text(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in records:
        freqs = [counts[token] for token in tokenize_text(text)]
        expected.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                math.fsum(math.log10((c + 1) / smoothed_total) for c in freqs),
            )
        )
    assert actual == [
        (*fields, pytest.approx(score, rel=1e-9, abs=1e-9))
        for *fields, score in sort_records(expected)
    ]


def generate_counting_text(seed, num_words=80):
    """Generate numbered words where each number is the one two positions earlier plus one, modulo 50."""
    numbers = random.Random(seed).sample(range(50), 2)
    while len(numbers) < num_words:
        numbers.append((numbers[-2] + 1) % 50)
    return " ".join(f"w{number}" for number in numbers)


def measure_peak_memory(func):
    """Call ``func`` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def counting_model(spark):
    docs_df = documents(
        spark, [(n, generate_counting_text(n)) for n in range(3_000)]
    ).repartition(3)
    return train_language_model(docs_df, ModelSettings(levels=2, frequent_words=48))


def test_job_computes_exact_unigram_baseline_and_beats_it_on_held_out_documents(spark):
    records = read_records("documents", "doc_id", "text", scale="sf0.01")
    train_records = [
        record for record in records if zlib.crc32(str(record[0]).encode()) % 7 != 2
    ]
    scores_df = jobs.language_model_scores(spark, data_dir("sf0.01"))
    assert_unigram_scores(rows(scores_df, *BASE_COLUMNS), train_records, records)
    held_out_pdf = scores_df.where("held_out").toPandas()
    assert len(held_out_pdf) == len(records) - len(train_records)
    assert set(held_out_pdf.train_tokens) == {
        sum(len(tokenize_text(text)) for _, text in train_records)
    }
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.9


def test_counts_are_exact_for_edge_cases_and_words_outside_broadcast_vocabulary(spark):
    train_records = make_edge_case_records()[3:]
    records = [*make_edge_case_records(), (20, "never seen")]
    model = train_language_model(
        with_conflicting_columns(documents(spark, train_records)),
        ModelSettings(frequent_words=5),
    )
    scores_df = score_documents(
        with_conflicting_columns(documents(spark, records)), model
    )
    assert_unigram_scores(rows(scores_df, *BASE_COLUMNS), train_records, records)
    assert all(-math.inf < score < 0 for (score,) in rows(scores_df, "score"))


def test_untrained_model_matches_unigram_baseline(spark):
    docs_df = documents(spark, make_edge_case_records())
    scores = rows(
        score_documents(docs_df, train_language_model(docs_df, ModelSettings(steps=0))),
        "base_score",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(
        [base_score for base_score, _ in scores], rel=1e-5
    )


def test_skip_features_learn_non_adjacent_dependencies(spark, counting_model):
    words = generate_counting_text(-1).split()
    records = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    scores_df = score_documents(documents(spark, records), counting_model)
    (_, base_score, ordered_score), (_, _, shuffled_score) = rows(
        scores_df, "doc_id", "base_score", "score"
    )
    assert shuffled_score < base_score < 4 * ordered_score


def test_next_token_probabilities_sum_to_one(counting_model):
    network, total_prob = counting_model.network, 0.0
    for token_id in np.unique(network.subclasses, return_index=True)[1]:
        steps = network.examples(np.array([3, 7, token_id]), np.array([3]))
        total_prob += math.prod(
            network.probabilities(r, odds)[2, labels[2]] for _, r, odds, labels in steps
        )
    assert total_prob == pytest.approx(1, abs=1e-5)
    assert (
        network.masses.sum()
        == counting_model.train_tokens + counting_model.distinct_tokens + 1
    )


def test_auto_sized_hash_tables_outperform_undersized_tables(spark):
    docs_df = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    train_df = docs_df.where("doc_id % 7 != 0")
    held_out_df = docs_df.where("doc_id % 7 = 0")
    auto_model = train_language_model(train_df)
    small_model = train_language_model(train_df, ModelSettings(hash_bits=14))
    auto_score, small_score = (
        score_documents(held_out_df, model).toPandas().score.sum()
        for model in (auto_model, small_model)
    )
    assert auto_score > 0.995 * small_score
    assert (
        auto_model.network.weights.nbytes + auto_model.network.seen.nbytes
        <= ModelSettings().max_table_bytes
    )


def test_hash_table_size_scales_with_token_count_up_to_limit():
    assert [
        ModelSettings().sized_for(num_tokens).hash_bits
        for num_tokens in (0, 1_000, 10_000, 10**12)
    ] == [8, 12, 16, 17]
    assert ModelSettings(max_table_bytes=1 << 30).sized_for(10**12).hash_bits == 20
    assert ModelSettings(hash_bits=10).sized_for(10**12).hash_bits == 10


def test_full_tables_are_allocated_once_per_task_and_not_on_driver(spark):
    settings = ModelSettings(hash_bits=17, steps=1)
    model, peak_bytes = measure_peak_memory(
        lambda: train_language_model(
            documents(spark, [(1, generate_counting_text(1))]), settings
        )
    )
    table_bytes = model.network.weights.nbytes + model.network.seen.nbytes
    assert peak_bytes < 0.5 * table_bytes

    broadcast = language_model._broadcast_network(spark, model)
    batch = pa.record_batch({"text": [generate_counting_text(2)]})
    updates, peak_bytes = measure_peak_memory(
        lambda: list(language_model._train_partition(iter([batch]), broadcast))
    )
    assert updates
    assert peak_bytes < 1.1 * table_bytes


@pytest.mark.parametrize(
    "settings", [{}, {"spark.sql.execution.arrow.maxBytesPerBatch": "32m"}]
)
def test_bounded_batches_limits_size_without_splitting_texts_and_restores_config(
    spark, configure, settings
):
    configure(settings)
    texts_df = spark.range(100, numPartitions=1).selectExpr("repeat('a', 1000) AS text")
    original_settings = spark.conf.getAll
    sizes_df = texts_df.mapInArrow(
        lambda batch_iter: (
            pa.record_batch({"size": [len("".join(batch["text"].to_pylist()))]})
            for batch in batch_iter
        ),
        "size long",
    )
    with batches.bounded_batches(spark, 10_000):
        assert rows(sizes_df) == [(10_000,)] * 10
    assert spark.conf.getAll == original_settings


@pytest.mark.parametrize("batch_rows", [1, 7, 200])
def test_training_slices_are_independent_of_batch_size(batch_rows):
    texts = pa.array(
        ["a" * size for size in random.Random(3).choices([0, 1, 5, 10, 20, 33], k=200)]
    )
    arrays = (
        texts[start : start + batch_rows] for start in range(0, len(texts), batch_rows)
    )
    assert list(batches.iter_slices_across_arrays(arrays, 10)) == list(
        batches.iter_slices(texts, 10)
    )


def test_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert rows(score_documents(documents(spark, []), model)) == []
    assert rows(score_documents(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
