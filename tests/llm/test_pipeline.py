"""Tests that each pipeline stage removes the expected data and leaves the rest unchanged."""

from pyspark.sql import functions as F

import corpus_pipeline
from nearvote.llm.shuffles import store
from nearvote.workspace import create_small_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_corpus,
    replace_words,
    generate_text,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, score string, n_chars long"


def write_tables(spark, data_dir, texts, benchmark_text):
    rows = [
        (doc_id, text, "north" if doc_id < 20 else None, "extra", len(text or ""))
        for doc_id, text in texts.items()
    ]
    create_small_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_df(
        spark, [(0, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_expected_data(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(20)}
    benchmark_text = generate_text(50, 30)
    dirty_texts = {
        20: None,
        21: "12345 !",
        22: replace_words(clean_texts[1], 5),
        23: f"{clean_texts[2]}\n{generate_text(51, 100)}",
        24: clean_texts[3].upper(),
        25: f"{generate_text(52, 100)} {replace_words(benchmark_text, 10)}",
    }
    docs = input_df = write_tables(
        spark, tmp_path, clean_texts | dirty_texts, benchmark_text
    )
    remaining_dirty_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        remaining_dirty_ids.append(
            {row.doc_id for row in docs.collect()} - set(clean_texts)
        )
    assert remaining_dirty_ids == [{22, 23, 24, 25}, {23, 24, 25}, {23, 25}, {23}]
    trimmed_row = (
        23,
        generate_text(51, 100),
        None,
        "extra",
        len(generate_text(51, 100)),
    )
    assert sorted(docs.collect()) == [
        *sorted(input_df.filter("doc_id < 20").collect()),
        trimmed_row,
    ]
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ) == [*clean_texts, 23]


def test_each_stage_handles_edge_cases_independently(spark, tmp_path):
    write_tables(spark, tmp_path, {}, None)
    rows = [
        *EDGE_CASE_TEXTS,
        (20, generate_text(1, 50)),
        (20, generate_text(1, 50)),
        (None, generate_text(2, 50)),
    ]
    extra_columns = {
        "lang": F.when(F.col("doc_id").isNull(), "north"),
        "original": F.lit(1),
        "n_lines": F.lit("mine"),
    }
    docs = store(create_corpus(spark, rows).withColumns(extra_columns))
    results = [
        stage(spark, docs, str(tmp_path)).collect()
        for _, stage in corpus_pipeline.STAGES
    ]
    (
        language_filter_ids,
        line_dedup_ids,
        doc_dedup_ids,
        decontaminated_ids,
        packed_ids,
    ) = (sorted((row.doc_id for row in stage_rows), key=str) for stage_rows in results)

    all_ids = [0, 1, 2, 20, 20, 3, 4, 5, 6, 7, None]
    assert {7, 20, None} <= set(language_filter_ids) and not {0, 1, 2, 4} & set(
        language_filter_ids
    )
    assert line_dedup_ids == decontaminated_ids == all_ids and set(packed_ids) == set(
        all_ids
    )
    assert doc_dedup_ids == [0, 20, 3, 4, 5, 6, 7, None]
    assert all(
        row[2:-3] + row[-2:] == (*CONFLICTING_COLUMNS, 1, "mine")
        for stage_rows in results[:-1]
        for row in stage_rows
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = create_corpus(spark, [None, "12 !", "one", "два"]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ) == [2, 3]


def test_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, {}, None)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
