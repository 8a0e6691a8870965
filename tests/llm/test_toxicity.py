"""Tests for toxicity classification using positive-unlabelled (PU) learning. All insults are invented words."""

import numpy as np
import pytest

from nearvote.llm import jobs
from nearvote.llm.toxicity import (
    SparseFeatureMatrix,
    ToxicityModel,
    TrainingConfig,
    minimize_risk,
)
from nearvote.workspace import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus,
    read_input_rows,
    generate_text,
)


def rude(seed, ending="ish"):
    return f"{generate_text(seed, 30)} Grumblot{ending}! {generate_text(-seed, 30)} snarfle{ending}"


@pytest.fixture(scope="module")
def model(spark):
    unlabelled = [
        rude(seed) if seed % 5 == 0 else generate_text(seed, 60)
        for seed in range(100, 500)
    ]
    config = TrainingConfig(max_positives=25, max_unlabelled=300)
    return ToxicityModel.fit(
        create_corpus(spark, map(rude, range(30))),
        create_corpus(spark, unlabelled),
        0.2,
        config,
    )


def test_generalizes_to_unseen_texts_and_suffixes_without_negative_labels(spark, model):
    texts = [rude(seed, "ers") for seed in range(1000, 1040)] + [
        generate_text(seed, 60) for seed in range(2000, 2040)
    ]
    scores = [
        row.score
        for row in collect_sorted_by_id(model.score(create_corpus(spark, texts)))
    ]
    assert min(scores[:40]) > 0.5 > 0.2 > max(scores[40:])


def test_edge_cases_get_low_scores(spark, model):
    rows = collect_sorted_by_id(
        model.score(
            create_corpus(
                spark, [*EDGE_CASE_TEXTS, (50, "same"), (50, "same"), (None, "x")]
            )
        )
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= row.score < 0.3 for row in rows
    )
    assert (
        rows[0].score == rows[1].score
        and rows[-3] == rows[-2]
        and rows[-1].doc_id is None
    )


def test_scores_equal_prior_without_positive_examples(spark):
    empty_df = create_corpus(spark, [])
    docs = create_corpus(spark, ["a", None])
    prior_only_model = ToxicityModel.fit(empty_df, docs, 0.1)
    assert [
        row.score for row in prior_only_model.score(docs).collect()
    ] == pytest.approx([0.1, 0.1])
    assert prior_only_model.score(empty_df).isEmpty()


def test_selects_all_features_with_sufficient_support(spark):
    insults = generate_text(1, 2000, "south")
    positives = create_corpus(
        spark, [f"{insults} {generate_text(seed, 5)}" for seed in range(10)]
    )
    unlabelled = create_corpus(
        spark, [generate_text(seed, 20) for seed in range(100, 200)]
    )
    assert (
        len(ToxicityModel.fit(positives, unlabelled, 0.1).features)
        > len(set(insults.split()))
        > 1024
    )


def test_duplicates_of_long_toxic_text_do_not_affect_scores(spark, tmp_path):
    def run_scoring_job(data_dir, texts):
        rows = [
            (doc_id, text, int("Grumblot" in text)) for doc_id, text in enumerate(texts)
        ]
        df = create_small_df(spark, rows, "doc_id bigint, text string, toxic int")
        df.drop("toxic").write.parquet(str(data_dir / "documents.parquet"))
        df.drop("text").write.parquet(str(data_dir / "labels.parquet"))
        return collect_sorted_by_id(jobs.toxicity_scores(spark, str(data_dir)))

    texts = [
        rude(seed) if seed % 5 == 0 else generate_text(seed, 60) for seed in range(400)
    ]
    texts[0] = f"{rude(0)} {generate_text(1, 2000, 'south')}"
    scored_rows = run_scoring_job(tmp_path / "copied", texts + texts[:1] * 200)[:400]
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert [row.doc_id for row in held_out_rows if row.predicted] == [
        row.doc_id for row in held_out_rows if row.doc_id % 5 == 0
    ]
    assert [row.score for row in scored_rows] == pytest.approx(
        [row.score for row in run_scoring_job(tmp_path / "once", texts)]
    )


def test_negative_class_risk_stays_near_zero_when_positives_can_be_memorized():
    positives = SparseFeatureMatrix(20, np.arange(20), np.arange(20), np.ones(20))
    unlabelled = SparseFeatureMatrix(
        200, np.empty(0, int), np.empty(0, int), np.empty(0)
    )
    weights = minimize_risk(positives, unlabelled, 0.3, 20, TrainingConfig())
    assert (
        unlabelled.probabilities(weights).mean()
        - 0.3 * positives.probabilities(weights).mean()
        > -0.02
    )


def test_held_out_accuracy_and_no_label_leakage(spark, medium_data, tmp_path):
    rows = collect_sorted_by_id(jobs.toxicity_scores(spark, medium_data))
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(medium_data, "labels")
    }
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in label_by_id]
    y_true, y_pred = np.array(
        [(label_by_id[row.doc_id], row.predicted) for row in held_out_rows]
    ).T
    assert (y_true == y_pred).mean() >= 0.9 and y_pred[y_true == 1].mean() >= 0.6

    jobs.read_table(spark, medium_data, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = jobs.read_table(spark, medium_data, "labels")
    labels.filter(~jobs.is_held_out()).write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_by_id(jobs.toxicity_scores(spark, str(tmp_path))) == rows
