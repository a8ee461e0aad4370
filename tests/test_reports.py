"""Test the outputs, registry entries and error handling of the reporting jobs."""

import hashlib
import logging
import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pytest import approx

from hearthstat.operators.digest import content_digest
from hearthstat.plans import (
    artifacts,
    cleaning,
    composition,
    distributions,
    exploration,
    model_table,
    quality,
    views,
)
from hearthstat.rules import PERIOD_LABELS
from hearthstat.schema import CERTIFICATE_SCHEMA, MODEL_SCHEMA
from hearthstat.sources.inputs import InputTables, MissingInputError
from hearthstat.sources.registry import history
from hearthstat.sources.workspace import Workspace
from hearthstat.statements import load_sql_statement, with_shared_ctes
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    fetch_rows,
    read_json_report,
    registry,
    read_csv_report,
    collect_rows,
)
from tests.made_up import make_certificate


def test_each_table_builds_from_stored_upstream_table(
    spark, awkward_dir, output, caplog
):
    with caplog.at_level(logging.INFO, "hearthstat"):
        n_clean = cleaning.clean_certificates(spark, awkward_dir, output).count()
    assert (
        f"Read {InputTables(spark, awkward_dir).certificates().count()} certificates and wrote {n_clean}"
        in caplog.text
    )

    model_table.build_features(spark, output, output)
    stored_df = Workspace(spark, output).read_table(model_table.MODEL_TABLE).frame
    assert_matches_sql(stored_df, awkward_dir, with_shared_ctes("FROM model_table"))
    (entry,) = (
        entry
        for entry in registry(output)
        if entry["path"].startswith(model_table.MODEL_TABLE)
    )
    assert (
        entry["sha256"] == stored_df.agg(content_digest(stored_df.columns)).first()[0]
    )

    trend_df = views.yearly_trends_view(spark, output)
    assert_matches_sql(
        trend_df, awkward_dir, load_sql_statement(views.yearly_trends_view)
    )
    assert trend_df.collect() == sorted(trend_df.collect())

    model_table_path = output / "tables" / "model"
    fuel_stats_df = distributions.co2_boxplot_by_fuel(spark, model_table_path).select(
        "main_fuel_std", "n_cert", "median"
    )
    in_region_query = "SELECT main_fuel_std, count(*), median(co2_emissions_current) FROM model_table GROUP BY ALL"
    assert_same_rows(
        collect_rows(fuel_stats_df), fetch_rows(awkward_dir, in_region_query)
    )


@pytest.mark.parametrize(
    "job",
    [model_table.build_features, views.yearly_trends_view, views.period_summary_view],
)
def test_missing_input_error_lists_missing_tables(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="no model table, no clean table"):
        job(spark, str(tmp_path))


def test_exploratory_report(spark, awkward_dir, output):
    exploration.eda_report(spark, awkward_dir, output)
    assert [
        row["policy_period"]
        for row in read_csv_report(output, "exploration/period_summary")
    ] == list(PERIOD_LABELS)
    for name, n_rows in {
        "rating_counts": 7,
        "rating_counts_by_age": 84,
        "correlations": 121,
    }.items():
        assert len(read_csv_report(output, f"exploration/{name}")) == n_rows
    ((n_all, n_dated),) = fetch_rows(
        awkward_dir, "SELECT count(*), count(lodgement_year) FROM model_table"
    )
    for name, n_cert in {
        "co2_boxes_by_fuel": n_all,
        "yearly_scores_by_authority": n_dated,
    }.items():
        assert (
            sum(
                int(row["n_cert"])
                for row in read_csv_report(output, f"exploration/{name}")
            )
            == n_cert
        )
    assert len(registry(output)) == 6
    for entry in registry(output):
        assert (
            entry["sha256"]
            == hashlib.sha256((output / entry["path"]).read_bytes()).hexdigest()
        )


def test_rating_mix_is_written_in_wide_and_long_formats(spark, awkward_dir, output):
    composition.rating_mix_by_period(spark, awkward_dir, output)
    assert [
        len(read_csv_report(output, f"exploration/{name}"))
        for name in ("rating_mix", "rating_mix_long")
    ] == [5, 35]


def test_overwritten_file_round_trips_and_leaves_no_temp_files(spark, output):
    workspace = Workspace(spark, output)
    for document in ({"attempt": "the first, and longer"}, {"attempt": 2}):
        workspace.publish_json("note", document, "note")
        assert workspace.read_json("reports/note.json") == document
    assert not list(output.rglob("*draft*"))


def test_quality_report(spark, awkward_dir, output):
    quality.quality_report(spark, awkward_dir, output)
    missing_pcts = [
        float(row["missing_pct"])
        for row in read_csv_report(output, "quality/missing_values")
    ]
    assert len(missing_pcts) == 25 and missing_pcts == sorted(
        missing_pcts, reverse=True
    )
    assert {
        row["column_name"] for row in read_csv_report(output, "quality/statistics")
    } == set(MODEL_SCHEMA)
    assert len(read_csv_report(output, "quality/drift")) == sum(
        dtype in ("int", "double") for dtype in MODEL_SCHEMA.values()
    )
    assert len(registry(output, "quality_report")) == 3


def test_validation_reports_and_manifest_are_registered(spark, tables, output):
    input_dir = tables(
        certificates=[make_certificate(1), make_certificate(2, total_floor_area=None)]
    )
    quality.validate_dataset(spark, input_dir, output)
    views.dataset_manifest(spark, input_dir, output)
    raw_report = read_json_report(output, "validation_raw")
    model_report = read_json_report(output, "validation_model")
    assert (raw_report["ok"], raw_report["issues"], raw_report["n_rows"]) == (
        False,
        ["1 rows fail floor_area_bounds"],
        2,
    )
    assert (model_report["ok"], model_report["issues"], model_report["n_rows"]) == (
        True,
        [],
        1,
    )
    assert (
        raw_report["n_columns"],
        model_report["n_columns"],
        len(raw_report["highest_null_fractions"]),
    ) == (31, 40, 10)
    manifest = read_json_report(output, "manifest")
    assert (manifest["columns"], manifest["rows_per_period"]["Pre-GreenDeal"]) == (
        list(MODEL_SCHEMA),
        1,
    )

    history_df = (
        history(Workspace(spark, output).registry_lines())
        .orderBy("position_no")
        .select("kind", "ok")
    )
    assert history_df.collect() == [
        ("manifest", None),
        ("validation_report", True),
        ("validation_report", False),
    ]


def test_validation_reports_missing_columns(spark, awkward_dir):
    incomplete_df = (
        InputTables(spark, awkward_dir)
        .certificates()
        .drop("total_floor_area", "tenure")
    )
    result = quality.validate(incomplete_df, CERTIFICATE_SCHEMA)
    assert result.issues[0] == "Required columns are absent: tenure, total_floor_area"
    assert (
        len(result.violations) == 4
        and result.violations["floor_area_bounds"] == result.n_rows
    )


def test_raw_validation_fails_when_checked_column_is_missing(spark, tables):
    input_dir = tables(certificates=[make_certificate(1)])
    (file,) = Path(input_dir, "certificates.parquet").iterdir()
    pq.write_table(pq.read_table(file).drop_columns("co2_emissions_current"), file)
    actual = quality.validate_dataset(spark, input_dir).collect()
    assert len(actual) == 8 and not any(
        row.dataset_ok for row in actual if row.dataset == "raw"
    )


def test_raw_audit_reads_model_table_only_when_given_its_path(spark, tables):
    input_dir = tables(
        certificates=[
            make_certificate(1),
            make_certificate(2, local_authority_label="Elsewhere"),
        ]
    )
    before = quality.raw_data_audit(spark, input_dir).collect()
    model_table.build_features(spark, input_dir, input_dir)
    assert (
        quality.raw_data_audit(spark, input_dir).collect() == before
        and before[0].n_rows == 2
    )
    assert (
        quality.raw_data_audit(spark, f"{input_dir}/tables/model").first().n_rows == 1
    )


def test_multi_pass_reports_read_materialized_rows_instead_of_register(
    spark, awkward_dir
):
    files = model_table.load_materialized_model_rows(spark, awkward_dir).inputFiles()
    assert files and not any("certificates.parquet" in name for name in files)


def test_yearly_datasets_are_complete_and_registry_is_append_only(
    spark, awkward_dir, output
):
    first_run = artifacts.register_artifacts(spark, awkward_dir, output).collect()
    path_expr = "'certificates/' || coalesce(lodgement_year::VARCHAR, 'unknown')"
    expected = fetch_rows(
        awkward_dir,
        f"SELECT {path_expr}, 'dataset', count(*) FROM register GROUP BY ALL",
    )
    assert_same_rows([row[:3] for row in first_run], expected)
    initial_entries = registry(output)
    stored_df = spark.read.parquet(
        *(str(output / entry["metadata"]["folder"]) for entry in initial_entries)
    )
    assert_same_rows(
        collect_rows(stored_df),
        collect_rows(InputTables(spark, awkward_dir).certificates()),
        tolerance=0,
    )

    assert (
        artifacts.register_artifacts(spark, awkward_dir, output).collect() == first_run
    )
    assert len(registry(output)) == 2 * len(first_run) and all(
        entry in registry(output) for entry in initial_entries
    )


def test_digest_depends_only_on_content(spark):
    rows = [("a", None), ("b", "c")]
    variants = [
        rows,
        rows[::-1],
        [("a", ""), ("b", "c")],
        [(None, "a"), ("b", "c")],
        [("a", "c"), ("b", None)],
    ]
    variants += [
        rows[:1],
        rows + rows[:1],
        rows + [("x", "y")] * 2,
        [("a", None), ("bc", "")],
        rows + [(None, None)],
    ]
    variant_rows = [(n, *row) for n, variant in enumerate(variants) for row in variant]
    df = spark.createDataFrame(variant_rows, "n int, a string, b string")
    digests = dict(df.groupBy("n").agg(content_digest(["a", "b"])).collect())
    assert digests[0] == digests[1] and len(set(digests.values())) == len(variants) - 1
    assert len(bytes.fromhex(digests[0])) == 32


def test_age_pyramid_negates_first_authority_percentages(spark, awkward_dir):
    profiles = composition.age_profile_by_authority(spark, awkward_dir).toPandas()
    largest_authorities = list(
        profiles.groupby("local_authority_label").n_cert.sum().nlargest(2).index
    )
    for labels, (left, right) in (
        (None, largest_authorities),
        (["Gorsey", "Dunmere"], ["Gorsey", "Dunmere"]),
    ):
        scale = {left: -100, right: 100}
        expected = [
            (*row[:3], scale[row[0]] * row[3])
            for row in profiles.values.tolist()
            if row[0] in scale
        ]
        assert_same_rows(
            collect_rows(composition.age_pyramid(spark, awkward_dir, labels)), expected
        )


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    actual = {
        row[:2]: row
        for row in distributions.approx_quantiles_by_authority(
            spark, data_dir
        ).collect()
    }
    for measure in ("total_floor_area", "co2_emissions_current"):
        valid_filter = f"local_authority IS NOT NULL AND isfinite({measure})"
        query = f"SELECT local_authority, list_sort(list({measure})) FROM certificates WHERE {valid_filter} GROUP BY ALL"
        for authority, values in fetch_rows(data_dir, query):
            row, n = actual.pop((authority, measure)), len(values)
            assert (row.n_present, row.min_value, row.max_value) == (
                n,
                values[0],
                values[-1],
            )
            for p, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
                low, high = np.clip(
                    [math.floor((p - 0.005) * n), math.ceil((p + 0.005) * n) + 1], 1, n
                )
                assert values[low - 1] <= value <= values[high - 1]
    assert not actual


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, data_dir):
    counts_sql = "count(*), count(DISTINCT lmk_key), count(DISTINCT building_reference_number) FROM register"
    query = f"SELECT coalesce(policy_period, 'Other'), {counts_sql} GROUP BY ALL UNION ALL SELECT 'All', {counts_sql}"
    assert_same_rows(
        collect_rows(distributions.approx_distinct_dwellings(spark, data_dir)),
        fetch_rows(data_dir, query),
    )


def test_approx_distinct_counts_ignore_duplicates_and_partitioning(spark, tmp_path):
    keys_df = spark.range(90_000).select(col("id").cast("string").alias("lmk_key"))
    estimates = []
    for name, df in {
        "once": keys_df.coalesce(1),
        "twice": keys_df.union(keys_df).repartition(5),
    }.items():
        df.write.parquet(str(tmp_path / name / "certificates.parquet"))
        counts_df = distributions.approx_distinct_dwellings(spark, tmp_path / name)
        estimates.append(sorted(counts_df.drop("n_rows").collect()))
    assert (
        estimates[0]
        == estimates[1]
        == [(period, approx(90_000, rel=0.03), 0) for period in ("All", "Other")]
    )
