"""End-to-end pipeline tests on a corpus seeded with one test case per stage."""

from textwrap import fill

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_extra_columns_survive,
    insulting,
    random_words,
    replace_words,
    text_of,
    with_clashing_columns,
)
from tests.support import create_df
from tierwatch.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tierwatch.sources.scratch import stage
from tierwatch.sources.tables import read_table

TOXIC = set(range(0, 150, 5)) | {200}
COPY = 201
NEAR_COPY = 202
LEAK = 203


def write_input_tables(spark, data_dir, texts, labels, benchmark_items):
    docs = [
        (key, text, None, (None, "a", "b", "b")[(key or 0) % 4], 0)
        for key, text in texts
    ]
    for table, rows in (
        (DOCUMENTS, docs),
        (LABELS, labels),
        (BENCHMARK, benchmark_items),
    ):
        df = create_df(spark, table.schema.simpleString(), rows)
        df.coalesce(1).write.parquet(str(data_dir / table.name))
    return str(data_dir)


@pytest.fixture
def planted_dir(spark, tmp_path):
    texts = [
        (n, (insulting if n in TOXIC else text_of)(n, 80))
        for n in [*range(150), 200, 3]
    ]
    texts += [
        (COPY, text_of(1, 80)),
        (NEAR_COPY, fill(replace_words(random_words(2, 80), 0), 200)),
        (LEAK, f"{text_of(LEAK, 50)} {replace_words(random_words(999, 20), 7)}"),
        (204, f"{text_of(4, 80).upper()}\nthis is new"),
        (205, None),
        (206, ""),
        (None, text_of(207, 50_000)),
    ]
    labels = [(n, None, int(n in TOXIC)) for n in range(150)]
    return write_input_tables(spark, tmp_path, texts, labels, [(1, text_of(999, 20))])


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs = with_clashing_columns(read_table(spark, planted_dir, DOCUMENTS))
    dtypes = docs.dtypes
    expected_ids = {row.doc_id for row in docs.collect()}
    dropped_by_stage = [TOXIC, {COPY}, {NEAR_COPY}, {LEAK}]
    for (name, step), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_by_stage, strict=True
    ):
        docs, expected_ids = (
            stage(step(spark, docs, planted_dir)),
            expected_ids - dropped_ids,
        )
        assert (
            docs.dtypes == dtypes
            and {row.doc_id for row in docs.collect()} == expected_ids
        ), name
    assert docs.count() == len(expected_ids)
    assert docs.filter("doc_id = 204").select("text", "n_chars").first() == (
        "this is new",
        11,
    )

    mixture = corpus_pipeline.STAGES[-1][1](spark, docs, planted_dir).collect()

    assert sorted(row.position for row in mixture) == list(range(len(expected_ids)))
    assert {row.doc_id for row in mixture} <= expected_ids
    assert {row.source for row in mixture} == {None, "a", "b"}
    assert_extra_columns_survive(mixture)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
