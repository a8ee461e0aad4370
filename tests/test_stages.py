"""Test the end-to-end report pipeline, resuming interrupted runs, and the CLI."""

from collections import Counter

import pytest

from hearthstat import cli
from hearthstat.ml.features import NoTrainingRowsError
from hearthstat.plans import stages
from hearthstat.plans.archives import merge_archives
from hearthstat.plans.stages import STAGES, run_all_stages
from hearthstat.sources.inputs import MissingInputError
from hearthstat.sources.workspace import Workspace
from hearthstat.statements import has_sql_statement, load_sql_statement
from tests import made_up
from tests.comparing import fetch_rows, read_json_report, registry, run_sql


@pytest.mark.usefixtures("small_models")
def test_interrupted_run_resumes_without_repeating_completed_stages(
    spark, awkward_dir, tables, output, monkeypatch
):
    input_tables = made_up.generate_edge_case_tables()
    core_rows = input_tables["certificates"] + [
        row[1:]
        for row in run_sql(awkward_dir, load_sql_statement(merge_archives)).fetchall()
    ]
    count_query = (
        "SELECT (SELECT count(*) FROM cleaned), (SELECT count(*) FROM model_table)"
    )
    ((n_clean, n_model),) = fetch_rows(tables(certificates=core_rows), count_query)
    n_raw = len(input_tables["certificates"]) + len(input_tables["archive_lines"])
    row_counts = [
        (n_raw, len(core_rows)),
        (len(core_rows), n_clean),
        (n_clean, n_model),
    ] + [(n_model, None)] * 6
    expected = [
        (stage, order, *counts, "done")
        for order, (stage, counts) in enumerate(zip(STAGES, row_counts), 1)
    ]

    def fail_stage(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(stages, "write_validation_reports", fail_stage)
        run_all_stages(spark, awkward_dir, output)
    assert not registry(output, "validation_report")

    assert run_all_stages(spark, awkward_dir, output).collect() == expected
    entries = registry(output)
    assert set(Counter(entry["path"] for entry in entries).values()) == {1}
    assert {entry["kind"] for entry in entries} >= {
        "dataset",
        "table",
        "model",
        "model_card",
        "validation_report",
    }
    assert all((output / entry["path"]).exists() for entry in entries)
    assert {version.name for version in output.glob("tables/*/v*")} == {"v000001"}

    assert run_all_stages(spark, awkward_dir, output).collect() == expected
    assert registry(output) == entries


def test_changed_input_reruns_downstream_stages(spark, tmp_path, output):
    certificates = [
        made_up.make_certificate(1),
        made_up.make_certificate(2, local_authority_label="Harwell"),
    ]
    input_dir = made_up.write_tables(tmp_path / "data", certificates=certificates)
    selected_stages = (*STAGES[:3], "manifest")
    run_all_stages(spark, input_dir, output, selected_stages)
    assert read_json_report(output, "manifest")["n_rows"] == 1
    made_up.write_rows(
        tmp_path / "data/authorities.parquet/more.parquet",
        "authorities",
        [("Z9", "Harwell", True)],
    )
    run_all_stages(spark, input_dir, output, selected_stages)
    assert read_json_report(output, "manifest")["n_rows"] == 2
    assert [
        len(list((output / "tables" / name).iterdir()))
        for name in ("core", "clean", "model")
    ] == [1, 2, 2]

    (tmp_path / "data/authorities.parquet/more.parquet").unlink()
    run_all_stages(spark, input_dir, output, ["clean"])
    clean_row_counts = [
        entry["metadata"]["rows"]
        for entry in registry(output)
        if entry["metadata"].get("stage") == "clean"
    ]
    assert clean_row_counts == [1, 2, 1]


@pytest.mark.parametrize(
    ("stage", "missing"),
    [
        ("merge", "archive_lines"),
        ("clean", "core"),
        ("features", "clean"),
        ("eda", "model"),
    ],
)
def test_stage_error_names_missing_input(spark, tmp_path, output, stage, missing):
    with pytest.raises(MissingInputError, match=rf"{missing}( is missing|,)"):
        run_all_stages(spark, str(tmp_path), output, [stage])


STAGES_REQUIRING_TRAINING_DATA = {
    *(
        "boosting_grid_search",
        "mlp_random_search",
        "feature_importance",
        "shapley_values",
        "shapley_summary",
    ),
    *(
        "shapley_dependence",
        "score_with_saved_models",
        "train_regressors",
        "train_classifiers",
        "model_cards",
    ),
    *("classifier_overfit_check", "run_all_stages"),
}


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in cli.jobs().items()
        if not has_sql_statement(job) and name != "score_deliveries"
    ],
)
def test_job_on_empty_input_succeeds_or_raises_no_training_rows_error(
    spark, empty_dir, name
):
    if name in STAGES_REQUIRING_TRAINING_DATA:
        with pytest.raises(NoTrainingRowsError):
            cli.jobs()[name](spark, empty_dir)
    else:
        actual = cli.jobs()[name](spark, empty_dir).collect()
        assert all(
            isinstance(value, str) or not value or value == 2
            for row in actual
            for value in row
        )


def test_cli_commands(spark, awkward_dir, tmp_path, output, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    assert "policy_effects " in run_cli("jobs")
    run_cli(
        "job",
        "random_sample",
        "--data",
        awkward_dir,
        "--output",
        output,
        "--option",
        "size=12",
    )
    assert Workspace(spark, output).read_table("results/random_sample").rows == 12
    assert "results/random_sample/v000001" in run_cli("history", "--output", output)

    certificate = made_up.make_certificate()
    csv_text = f"{made_up.to_csv_line(certificate)}\n{made_up.to_csv_line(certificate.values())}"
    (tmp_path / "one.zip").write_bytes(made_up.make_zip({"certificates.csv": csv_text}))
    assert "one.zip" in run_cli("load", "--downloads", tmp_path, "--output", output)
    assert "one.zip.zip" in run_cli(
        "merge", "--extracted", output / "unpacked", "--output", output
    )
    assert "done" in run_cli(
        "run",
        "--data",
        awkward_dir,
        "--output",
        output,
        "--stage",
        "clean",
        "--stage",
        "features",
    )
    assert "2010" in run_cli("job", "yearly_trends_view", "--data", output)
    with pytest.raises(SystemExit, match="holds no model table"):
        run_cli("job", "yearly_trends_view", "--data", tmp_path)
    with pytest.raises(SystemExit, match="unexpected keyword argument 'colour'"):
        run_cli("job", "random_sample", "--data", awkward_dir, "--option", "colour=red")
