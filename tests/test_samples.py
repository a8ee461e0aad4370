"""Test that samples have the exact size, are subsets of the input, are unbiased and do not depend on row order."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import explode, greatest, lit
from pytest import approx

from hearthstat.operators import sampling
from hearthstat.plans import samples
from tests import made_up
from tests.comparing import assert_same_rows, fetch_rows, collect_rows


def test_dwelling_split(spark, data_dir):
    actual = collect_rows(samples.dwelling_split(spark, data_dir))
    rows = fetch_rows(
        data_dir, "SELECT lmk_key, building_reference_number FROM certificates"
    )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    test, train = (
        {dwelling for _, dwelling, subset in actual if subset == split}
        for split in ("test", "train")
    )
    assert None in train and not test & train
    assert len(test) == (len(test | train) - 1) // 5


def test_single_dwelling_is_assigned_to_test_set(spark, tables):
    input_dir = tables(
        certificates=[
            made_up.make_certificate(1),
            made_up.make_certificate(2, building_reference_number=None),
        ]
    )
    assert sorted(collect_rows(samples.dwelling_split(spark, input_dir))) == [
        ("1", "01", "test"),
        ("2", None, "train"),
    ]


def assert_proportional(sample, population, size):
    assert len(sample) == size and Counter(sample) <= Counter(population)
    assert (
        abs(
            sum(row[-1] for row in sample)
            - size * sum(row[-1] for row in population) / len(population)
        )
        < 1
    )


def test_stratified_split(spark, data_dir):
    actual = collect_rows(samples.stratified_split(spark, data_dir))
    rows = fetch_rows(data_dir, "SELECT lmk_key, score, score < 69 FROM scored")
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert_proportional(
        [row[:3] for row in actual if row[3] == "test"], rows, math.ceil(len(rows) / 5)
    )


def test_stratified_downsample(spark, data_dir):
    budgets = (1, 333, 4_000, 200_000)
    actual = collect_rows(samples.stratified_downsample(spark, data_dir, budgets))
    rows = fetch_rows(data_dir, "SELECT lmk_key, score, score < 69 FROM scored")
    for budget in budgets:
        assert_proportional(
            [row[1:] for row in actual if row[0] == budget],
            rows,
            min(budget, len(rows)),
        )


def test_random_sample(spark, sample_dir):
    actual = collect_rows(samples.random_sample(spark, sample_dir))
    query = "SELECT lmk_key, local_authority, main_fuel, co2 FROM register WHERE co2 BETWEEN 0 AND 30"
    assert len(actual) == 4_000 and Counter(actual) <= Counter(
        fetch_rows(sample_dir, query)
    )


def test_duplicate_rows_are_sampled_proportionally(spark, awkward_dir):
    ((hot_key_share,),) = fetch_rows(
        awkward_dir,
        "SELECT avg((lmk_key = 'hot')::INT) FROM register WHERE co2 BETWEEN 0 AND 30",
    )
    keys = [
        row.lmk_key
        for row in samples.random_sample(spark, awkward_dir, size=100).collect()
    ]
    assert keys.count("hot") == approx(100 * hot_key_share, abs=1)


def test_sample_per_fuel(spark, data_dir):
    actual = collect_rows(samples.sample_per_fuel(spark, data_dir, size=200))
    rows = fetch_rows(
        data_dir,
        "SELECT main_fuel_std, lmk_key, co2 FROM labelled WHERE co2 BETWEEN 0 AND 30",
    )
    fuel_counts = Counter(fuel for fuel, _, _ in rows)
    assert Counter(row[:2] for row in actual) == {
        (fuel, size): min(size, 200) for fuel, size in fuel_counts.items()
    }
    assert Counter((fuel, key, co2) for fuel, _, key, co2 in actual) <= Counter(rows)


def test_sample_per_archive(spark, data_dir):
    actual = collect_rows(samples.sample_per_archive(spark, data_dir))
    lines = fetch_rows(
        data_dir,
        "SELECT archive_name, line_id, line_text FROM archive_lines WHERE line_text <> ''",
    )
    line_counts = Counter(name for name, _, _ in lines)
    expected = {
        (cap, name, size): min(cap, size)
        for cap in (50, 50_000)
        for name, size in line_counts.items()
    }
    assert (
        Counter(row[:3] for row in actual)
        == Counter(row[:3] for row in set(actual))
        == expected
    )
    assert {(name, *line) for _, name, _, *line in actual} <= set(lines)


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (samples.dwelling_split, {}),
        (samples.stratified_split, {}),
        (samples.stratified_downsample, {"budgets": [50, 700]}),
        (samples.sample_per_fuel, {"size": 30}),
        (samples.sample_per_archive, {}),
    ],
)
def test_sample_is_independent_of_file_layout_and_size_limits(
    spark, awkward_dir, tmp_path, request, job, options
):
    expected = collect_rows(job(spark, awkward_dir, **options))
    made_up.write_tables(tmp_path)
    for table, rows in made_up.generate_edge_case_tables().items():
        for part in range(3):
            made_up.write_rows(
                tmp_path / f"{table}.parquet" / f"more-{part}.parquet",
                table,
                rows[::-1][part::3],
            )
    request.getfixturevalue("as_if_huge")
    assert_same_rows(collect_rows(job(spark, str(tmp_path), **options)), expected)


def test_rows_have_equal_inclusion_probability(spark):
    values = explode(lit(["a", "b", "b", "b", "c", "d", "d"])).alias("value")
    df = spark.range(3_000).select("id", values)
    counts_df = (
        sampling.samples(df, [2], seed=1, strata=["id"]).groupBy("value").count()
    )
    expected = {
        value: 3_000 * copies * 2 / 7
        for value, copies in {"a": 1, "b": 3, "c": 1, "d": 2}.items()
    }
    assert dict(counts_df.collect()) == approx(expected, abs=100)


def test_shuffle_size_stays_close_to_sample_size(spark, monkeypatch):
    shuffled_dfs = []
    original_count_copies = sampling._count_copies
    monkeypatch.setattr(
        sampling,
        "_count_copies",
        lambda df: shuffled_dfs.append(df) or original_count_copies(df),
    )
    assert (
        sampling.samples(spark.range(1_500_000), [4_000], seed=1).distinct().count()
        == 4_000
    )
    assert "id" in shuffled_dfs[-1].columns and shuffled_dfs[-1].count() < 8_000


def test_fold_sizes_differ_by_at_most_one(spark, as_if_huge):
    df = spark.range(1_003).select(greatest("id", lit(400)).alias("value"))
    folds_pdf = sampling.assign_random_folds(df, 7, seed=1).toPandas()
    assert sorted(folds_pdf.groupby("hand").n.sum()) == [143] * 5 + [144] * 2
    assert folds_pdf.groupby("value").n.sum().to_dict() == {400: 401} | dict.fromkeys(
        range(401, 1_003), 1
    )
