"""Tests for the corpus pipeline on injected bad records, edge cases and sample data."""

import random

import corpus_pipeline
from postroom.llm.frames import WorkingTables
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, assign_doc_ids, words
from tests.rows import read_table, to_records


def iter_stage_outputs(spark, docs_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        yield (docs_df := WorkingTables(spark).keep(stage(spark, docs_df, data_dir)))


def test_each_stage_removes_its_injected_bad_records(spark, tmp_path):
    rng = random.Random(12)
    clean_texts = [" ".join(words(rng, 200)) for _ in range(4)]
    benchmark_text, footer = (" ".join(words(rng, 15)) for _ in range(2))
    texts = [
        clean_texts[0],
        f"{clean_texts[1]}\n{footer}",
        f"{clean_texts[2]}\n{footer}",
        clean_texts[0],
    ]
    texts += [f"{clean_texts[0]} more", f"{clean_texts[3]} {benchmark_text}"]
    rows = [
        *assign_doc_ids([*texts, "again " * 100, *EDGE_CASE_TEXTS]),
        (0, texts[0]),
        (None, texts[0]),
    ]
    spark.createDataFrame([(1, benchmark_text)], ["item_id", "text"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    spark.createDataFrame([(0, 1)], ["doc_id", "quality"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df = create_documents_df(spark, rows)
    *filtered_dfs, encoded_df = iter_stage_outputs(spark, docs_df, str(tmp_path))
    assert all(df.columns == docs_df.columns for df in filtered_dfs)
    remaining_ids = [
        sorted(str(row.doc_id) for row in to_records(df)) for df in filtered_dfs
    ]
    assert remaining_ids == [[*"0012345", "None"], [*"001245"], [*"0125"], [*"012"]]
    assert {row.text for row in to_records(encoded_df) if row.round_trip} == {
        texts[0],
        texts[1],
        clean_texts[2],
    }


def test_line_dedup_keeps_frequent_short_lines_only_in_first_document(spark, tmp_path):
    # The texts and their licence line are synthetic test data.
    texts = [
        f"opening {i}\nFree to share.\nmiddle {i}\n*\nending {i}" for i in range(60)
    ]
    deduplicated_df = corpus_pipeline.line_dedup(
        spark, create_documents_df(spark, assign_doc_ids(texts)), str(tmp_path)
    )
    expected = [
        texts[0],
        *(f"opening {i}\nmiddle {i}\nending {i}" for i in range(1, 60)),
    ]
    assert sorted(
        (row.doc_id, row.text) for row in to_records(deduplicated_df)
    ) == assign_doc_ids(expected)


def test_downstream_stages_preserve_null_and_blank_texts(spark, data_root):
    docs_df = create_documents_df(spark, assign_doc_ids(EDGE_CASE_TEXTS))
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert {
            row.text
            for row in to_records(stage(spark, docs_df, f"{data_root}/sf0.001"))
        } == set(EDGE_CASE_TEXTS)


def test_all_stages_handle_empty_input(spark, data_root):
    assert all(
        df.isEmpty()
        for df in iter_stage_outputs(
            spark, create_documents_df(spark, []), f"{data_root}/sf0.001"
        )
    )


def test_pipeline_deduplicates_and_encodes_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = to_records(corpus_pipeline.run(spark, data_dir))
    input_count = len(read_table(data_dir, "documents"))
    assert (
        0.6 * input_count < len(rows) == len({row.text for row in rows}) < input_count
    )
    assert all(
        row.round_trip and row.n_chars == len(row.text) and row.n_tokens > 0
        for row in rows
    )
