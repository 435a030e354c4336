"""End-to-end pipeline tests with injected bad documents, and per-stage edge-case tests."""

import pytest

import corpus_pipeline
from loanloom.workspace import create_small_dataframe
from tests.llm.corpora import corpus, replace_words, prose

BENCHMARK_ITEM = prose(900, 40)
CLEAN_TEXTS = [prose(seed, 150) for seed in range(200)]
BAD_TEXTS = [
    # "zorkish" is a made-up insult that stands in for toxic content.
    *(
        f"{prose(seed, 70)} you zorkish {prose(-seed, 70)}"
        for seed in range(1000, 1040)
    ),
    *(text.replace(" ", " \n") for text in CLEAN_TEXTS[:10]),
    *(replace_words(text, 1, 0) for text in CLEAN_TEXTS[5:20]),
    f"{prose(901, 100)} {BENCHMARK_ITEM}",
]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("planted")
    texts = CLEAN_TEXTS + BAD_TEXTS
    labels = [(doc_id, int("zorkish" in text)) for doc_id, text in enumerate(texts)]
    tables = {
        "documents": corpus(spark, texts),
        "labels": create_small_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_dataframe(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_drops_bad_documents_and_mixes_all_clean_documents(spark, planted_dir):
    mixed_rows = corpus_pipeline.run(spark, planted_dir).collect()
    assert sorted(
        (row.doc_id, row.text) for row in mixed_rows if not row.epoch
    ) == list(enumerate(CLEAN_TEXTS))
    assert len(mixed_rows) == 1.5 * len(CLEAN_TEXTS)


def test_all_stages_handle_edge_case_rows(spark, odd_docs, planted_dir):
    docs_df, row_counts = odd_docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(spark, docs_df, planted_dir)
        assert docs_df.dtypes == odd_docs.dtypes
        row_counts.append(docs_df.count())
    assert row_counts == [15, 11, 10, 10]
    assert corpus_pipeline.in_training_order(spark, docs_df, planted_dir).count() >= 8


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, no_docs, planted_dir, name, stage):
    result_df = stage(spark, no_docs, planted_dir)
    assert result_df.collect() == [] and result_df.columns[:5] == no_docs.columns
