import pytest

import corpus_pipeline
from loadbay.llm import byte_bpe
from loadbay.sources.scratch import materialize
from loadbay.sources.tables import create_local_df
from tests.llm.corpora import (
    documents,
    make_edge_case_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, values

EXTRA_COLUMNS = ", lang string, source string"


@pytest.fixture
def folder(spark, tmp_path):
    create_local_df(spark, [(100, 1)], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, folder):
    long_text = generate_text(0, 5000)
    records = [
        (n, generate_text(n), "en", "hot" if n < 244 else "cold")
        for n in range(100, 260)
    ]
    injected_texts = {
        1: long_text,
        2: "too short",
        3: "again and again " * 50,
        4: long_text.replace(" ", "  "),
        5: long_text + " more",
    }
    docs = documents(
        spark,
        records + [(n, text, "en", "hot") for n, text in injected_texts.items()],
        EXTRA_COLUMNS,
    )
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        removed_ids[name], docs = (
            set(values(docs, "doc_id")) - set(values(output_df, "doc_id")),
            output_df,
        )
    assert list(removed_ids.values())[:3] == [{2, 3}, {4}, {5}]
    source_counts = dict(rows(docs.groupBy("source").count()))
    assert source_counts["cold"] == 16 and 48 <= source_counts["hot"] <= 72


def test_edge_case_rows_are_encoded_exactly_once(spark, folder):
    docs = documents(
        spark,
        [(*record, None, None) for record in make_edge_case_records()],
        EXTRA_COLUMNS,
    )
    with_conflicting_columns(docs).write.parquet(f"{folder}/documents.parquet")
    encoded = corpus_pipeline.run_pipeline(spark, folder)
    assert set(values(encoded, "round_trip")) == {True}
    decoded = values(
        byte_bpe.decode_documents(encoded, byte_bpe.read_vocabulary()), "decoded"
    )
    assert decoded == sorted(
        {text.encode() for _, text in make_edge_case_records()[5:]}
    )


def test_empty_input(spark, folder):
    documents(spark, [], EXTRA_COLUMNS).write.parquet(f"{folder}/documents.parquet")
    assert rows(corpus_pipeline.run_pipeline(spark, folder)) == []
