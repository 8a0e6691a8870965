"""Tests for the CLI, restarts, reruns and strict modes."""

import pytest

from nearvote import cli, experiment
from nearvote.classifier import Classifier
from nearvote.operators.metrics import UnmatchedIdError, unpivot_scores
from nearvote.plans import investments, runs, updates
from nearvote.roles import Roles
from nearvote.sources.export import MalformedLineError
from nearvote.sources.stores import PredictionStore
from nearvote.sources.tables import Output, Table
from nearvote.workspace import create_small_df
from tests.brute_force import read
from tests.comparison import REFERENCE_QUERIES, assert_matches_sql


@pytest.fixture
def text_export(small_data, tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()
    for row in sorted(
        read(small_data, "investment_lines"), key=lambda row: row["byte_offset"]
    ):
        with open(folder / row["file_name"], "a", encoding="utf-8") as file:
            file.write(row["line"] + "\n")
    return folder


def stop(*_, **__):
    raise InterruptedError


def test_experiment_resumes_unless_input_changed(
    spark, small_data, text_export, tmp_path, monkeypatch
):
    def make_experiment():
        return experiment.Experiment(spark, str(text_export), str(tmp_path / "out"))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(experiment, "cross_validate", stop)
        make_experiment().run()
    monkeypatch.setattr(experiment, "holdout_predictions", stop)
    assert_matches_sql(
        make_experiment().run(), REFERENCE_QUERIES["investments_full_run"], small_data
    )
    for metric in ("recall", "precision", "f1"):
        header, *lines = (tmp_path / "out" / f"{metric}.txt").read_text().splitlines()
        assert (
            header.startswith("neighbors,")
            and "operating" in header
            and len(lines) == 10
        )

    count_before = make_experiment().records().count()
    (text_export / "new.csv").write_text(",".join(["1"] * 34))
    assert make_experiment().records().count() == count_before + 1


def test_experiment_command(spark, text_export, tmp_path, capsys):
    path_args = ["--input", str(text_export), "--output", str(tmp_path / "out")]
    cli.main(
        [
            "experiment",
            *path_args,
            *"--sample-fraction 0.5 --sweep-neighbors 1 3 --folds 2 --metrics f1".split(),
        ]
    )
    assert "holdout" in capsys.readouterr().out
    assert 100 < Output(spark, str(tmp_path / "out"))["records"].read().count() < 200
    assert [path.name for path in (tmp_path / "out").glob("*.txt")] == ["f1.txt"]


def test_experiment_command_with_legacy_sweep_options(
    spark, small_data, text_export, tmp_path
):
    legacy_args = (
        "--fold-scheme id_range --scaled-metrics recall --f1-undefined nan".split()
    )
    cli.main(
        [
            "experiment",
            "--input",
            str(text_export),
            "--output",
            str(tmp_path / "out"),
            *legacy_args,
        ]
    )
    scores_df = unpivot_scores(
        Output(spark, str(tmp_path / "out"))["sweep"].read(),
        ["neighbors", "status", "n_folds"],
    )
    sweep_df = scores_df.select("metric", "neighbors", "status", "n_folds", "value")
    assert_matches_sql(
        sweep_df, REFERENCE_QUERIES["investments_range_fold_sweep"], small_data
    )


def test_experiment_command_with_table_input_and_custom_distance(
    spark, small_data, tmp_path
):
    column_args = "--id-column specimen_id --feature-columns petal_length petal_width --label-column species".split()
    option_args = "--distance nearvote.plans.specimens:Canberra --store-classifier --sweep-neighbors 1".split()
    path_args = [
        "--input",
        f"{small_data}/specimens.parquet",
        "--output",
        str(tmp_path),
    ]
    cli.main(["experiment", *path_args, *column_args, *option_args])
    assert Output(spark, str(tmp_path))["holdout_report"].read().first().accuracy > 0.7
    with pytest.raises(ValueError, match="Canberra"):
        Classifier.load(spark, str(tmp_path / "classifier"))


def test_load_command_with_custom_layout(spark, tmp_path):
    (tmp_path / "flowers.csv").write_text("5.1,3.5,short\n6.0,2.2,tall\n")
    path_args = [
        "--input",
        str(tmp_path / "flowers.csv"),
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(
        ["load", *path_args, *"--feature-fields 0 1 --label-field 2 --strict".split()]
    )
    assert sorted(
        Output(spark, str(tmp_path / "out"))["features"].read().collect()
    ) == [(0, 5.1, 3.5), (1, 6.0, 2.2)]


def test_run_command(spark, small_data, tmp_path):
    cli.main(
        [
            "run",
            "stratified_folds",
            "--input",
            small_data,
            "--output",
            str(tmp_path),
            "--set",
            "folds=3",
        ]
    )
    assert {
        row.fold for row in Output(spark, str(tmp_path))["result"].read().collect()
    } == {0, 1, 2}


@pytest.mark.parametrize(
    "arguments, message",
    [
        ("experiment --sweep-neighbors 0 1", "at least 1"),
        ("experiment --metrics loss", "unknown metric"),
        ("experiment --folds 1", "two folds"),
        ("experiment --train-share 2", "between 0 and 1"),
        ("experiment --distance nowhere:Distance", "nor importable"),
        ("experiment --id-column id", "give all of"),
        ("load --label-field 4", "both"),
        ("run nothing", "no job"),
        ("run accuracy --set depth=1", "no option"),
    ],
)
def test_invalid_cli_arguments_fail_fast(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main([*arguments.split(), "--input", "missing", "--output", "missing"])
    assert message in capsys.readouterr().err


def test_strict_mode_raises_on_malformed_lines_and_unmatched_ids(spark, small_data):
    with pytest.raises(MalformedLineError, match=r"line \d+"):
        investments.investments_validation(spark, small_data, strict=True)
    with pytest.raises(UnmatchedIdError, match=r"company_id \d+"):
        runs.prediction_alignment(spark, small_data, strict=True)


def test_change_feed_merge_is_idempotent_across_batch_sizes(
    spark, small_data, tmp_path
):
    updates.training_set_merge(spark, small_data, str(tmp_path))
    rerun_df = updates.training_set_merge(spark, small_data, str(tmp_path), batches=3)
    assert_matches_sql(rerun_df, REFERENCE_QUERIES["training_set_merge"], small_data)


def test_refresh_writes_only_changed_predictions(spark, tmp_path):
    def make_training_df(label):
        return create_small_df(
            spark, [(1, 0.0, "a"), (2, 10.0, label)], "id long, x double, label string"
        )

    table = Table(spark, str(tmp_path))
    store = PredictionStore(table, Roles("id", ["x"], "label"), "query", k=1)
    store.write(
        make_training_df("b"),
        create_small_df(spark, [(7, 1.0), (8, 9.0)], "query long, x double"),
    )
    assert [
        store.refresh(make_training_df("c")),
        store.refresh(make_training_df("c")),
    ] == [1, 0]
    assert sorted(store.read().select("query", "prediction").collect()) == [
        (7, "a"),
        (8, "c"),
    ]
    assert len(table.commits()) == 2
