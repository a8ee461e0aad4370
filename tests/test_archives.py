"""Tests for archive selection, extraction, merging and conversion, using synthetic valid and corrupt archives."""

import csv
import hashlib
import io
import math
import zipfile
import zlib

import pytest

from hearthstat.plans import archives
from hearthstat.rules import MISSING_MARKERS
from hearthstat.schema import CERTIFICATE_SCHEMA
from hearthstat.sources.csv_files import write_csv_parts
from hearthstat.sources.csv_records import read_csv_records, list_extracted_files
from hearthstat.sources.inputs import InputTables
from hearthstat.sources.workspace import Workspace
from tests.comparing import assert_same_rows, fetch_rows, collect_rows
from tests.made_up import make_certificate, to_csv_line, make_zip

CSV = b"LMK_KEY,TOTAL_FLOOR_AREA\r\n007,55.5\r\n\r\nb,none\nc,1,2"
VALID_ZIP = make_zip(
    {"notice.txt": "made up", "certificates.csv": CSV}, zipfile.ZIP_STORED
)
DOWNLOADS = {
    "sound.zip": (VALID_ZIP, "ok"),
    "../up and out%.zip": (VALID_ZIP, "ok"),
    "_hidden.zip": (VALID_ZIP, "ok"),
    "empty.zip": (b"", "bad_zip"),
    "page.zip": (b"<html>Too many requests</html>", "bad_zip"),
    "cut.zip": (VALID_ZIP[:-30], "bad_zip"),
    "damaged notice.zip": (VALID_ZIP.replace(b"made up", b"made UP"), "bad_zip"),
    "damaged data.zip": (VALID_ZIP.replace(b"55.5", b"55.6"), "bad_zip"),
    "nested.zip": (
        make_zip({"inner/certificates.csv": CSV, "Certificates.csv": CSV}),
        "no_certificates",
    ),
    "no members.zip": (make_zip({}), "no_certificates"),
}


@pytest.fixture
def downloads_dir(tables):
    return tables(
        archive_zips=[(name, content) for name, (content, _) in DOWNLOADS.items()]
    )


def test_select_archives_filters_by_year_and_warns_when_empty(
    spark, awkward_dir, caplog
):
    selected_df = archives.select_archives(
        spark, awkward_dir, ["year"], years={2025, 1999}
    )
    assert [row.archive_name for row in selected_df.collect()] == [
        "domestic-2025-11.zip"
    ]
    assert "selects no archive" not in caplog.text
    assert archives.select_archives(spark, awkward_dir, ["year"], years=[]).count() == 0
    assert "Mode 'year' selects no archive" in caplog.text
    with pytest.raises(ValueError, match="modes"):
        archives.select_archives(spark, awkward_dir, ["month"])


def test_extraction_skips_invalid_archives_and_is_idempotent(
    spark, downloads_dir, output
):
    stats = (len(CSV), hashlib.sha256(CSV).hexdigest(), 3)
    expected = [
        (name, status, *(stats if status == "ok" else [None] * 3))
        for name, (_, status) in DOWNLOADS.items()
    ]
    assert_same_rows(
        collect_rows(archives.extract_archives(spark, downloads_dir, output)), expected
    )
    inodes = {file: file.stat().st_ino for file in output.rglob("certificates.csv")}
    assert [file.parent.parent for file in inodes] == [output / "unpacked"] * 3
    assert len(list((output / "unpacked").iterdir())) == 3
    assert (output / "unpacked" / "sound.zip" / "certificates.csv").read_bytes() == CSV

    assert_same_rows(
        collect_rows(archives.extract_archives(spark, downloads_dir, output)), expected
    )
    assert {file: file.stat().st_ino for file in inodes} == inodes


def test_modified_archive_is_reextracted(spark, downloads_dir, tables, output):
    archives.extract_archives(spark, downloads_dir, output)
    updated_dir = tables(
        archive_zips=[
            ("sound.zip", make_zip({"certificates.csv": "\ufeffLMK_KEY\nnew\n"}))
        ]
    )
    loaded_df = archives.load_downloaded_archives(spark, updated_dir, output)
    assert [row[:2] for row in loaded_df.collect()] == [("sound.zip", "new")]


def test_load_preserves_archive_names(spark, downloads_dir):
    loaded_df = archives.load_downloaded_archives(spark, downloads_dir)
    loaded_df = loaded_df.select("archive_name", "lmk_key", "total_floor_area")
    valid = [name for name, (_, status) in DOWNLOADS.items() if status == "ok"]
    assert_same_rows(
        collect_rows(loaded_df),
        [(name, *row) for name in valid for row in (("007", 55.5), ("b", None))],
    )


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.mark.parametrize("piece_bytes", [1, 2, 7, 23, 1_000])
def test_records_are_read_exactly_once_across_split_boundaries(
    spark, tmp_path, piece_bytes
):
    records = ["a", "naïve \U0001f3e0", "a lone \r in it"]
    records += ['k2,"two\nlines",60', 'k3,"note\r\n\r\nKEY\nboiler,7\nend",70']
    records += ['a stray " quote', '"closed" then " stray']
    records += ['"doubled ""\n"" quotes",",\n"', '"\n","\n","\n"', "a", "last"]
    text = (
        '\ufeff"KEY"\r\n'
        + "\n".join(records[:4])
        + "\r\n\nKEY\n"
        + "\r\n".join(records[4:])
    )
    files = {
        "open end": text,
        "closed (é)": text + "\n",
        "_cut": text + '\n"never\nclosed',
    }
    files |= {"header only": "KEY\n", "nothing": ""}
    folder = write_files(
        tmp_path,
        {f"{name}/certificates.csv": content for name, content in files.items()},
    )
    actual_df = read_csv_records(
        list_extracted_files(spark, folder).frame, folder, piece_bytes
    )
    expected = [
        (f"{name}.zip", record) for name in list(files)[:3] for record in records
    ]
    assert_same_rows(
        collect_rows(actual_df), [*expected, ("_cut.zip", '"never\nclosed')]
    )


def test_load_parses_quoted_multiline_fields(spark, tables):
    text = "LMK_KEY,MAIN_HEATING_CONTROLS,TOTAL_FLOOR_AREA\n"
    text += 'k1,plain,50\nk2,"two\r\nlines",60\nk3,"note\nboiler,timer,7\nend",70'
    folder = tables(archive_zips=[("a.zip", make_zip({"certificates.csv": text}))])
    loaded_df = archives.load_downloaded_archives(spark, folder)
    expected = [
        (key, note, float(area))
        for key, note, area in list(csv.reader(io.StringIO(text, newline="")))[1:]
    ]
    assert_same_rows(
        collect_rows(
            loaded_df.select("lmk_key", "main_heating_controls", "total_floor_area")
        ),
        expected,
    )


def test_merges_csv_folders_and_keeps_existing_table_on_empty_input(
    spark, tmp_path, output, caplog
):
    files = {
        "a/certificates.csv": 'Floor_Height,EXTRA,lmk_key\n2.5,x,k1\n1,2\n3,x"y,k\n'
    }
    files["b/certificates.csv"] = "LMK_KEY\nk2"
    ignored = [
        "certificates.csv",
        "c/Certificates.csv",
        "c/deeper/certificates.csv",
        "a/certificates.csv.part",
    ]
    folder = write_files(
        tmp_path / "extracted", files | dict.fromkeys(ignored, "LMK_KEY\nignored")
    )
    for source in (folder, folder, str(tmp_path / "nowhere")):
        core_df = archives.merge_csv_folders(spark, source, output).select(
            "archive_name", "lmk_key", "floor_height"
        )
        assert sorted(core_df.collect()) == [
            ("a.zip", "k1", 2.5),
            ("b.zip", "k2", None),
        ]
    assert "the core table stays" in caplog.text
    rejected_df = (
        Workspace(spark, output).read_table(archives.REJECTED_LINES_TABLE).frame
    )
    assert sorted(rejected_df.collect()) == [
        ("a.zip", "1,2", "field_count"),
        ("a.zip", '3,x"y,k', "bad_quote"),
    ]
    assert archives.merge_csv_folders(spark, str(tmp_path / "nowhere")).collect() == []


def test_sample_archives_match_stdlib_parsing(spark, sample_dir):
    files = {}
    for name, content in fetch_rows(sample_dir, "FROM archive_zips"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            files[name] = {
                member: archive.read(member) for member in archive.namelist()
            }["certificates.csv"]
        except (zipfile.BadZipFile, zlib.error, KeyError):
            continue
    hashes_df = (
        archives.extract_archives(spark, sample_dir)
        .where("status = 'ok'")
        .select("archive_name", "csv_sha256")
    )
    assert dict(hashes_df.collect()) == {
        name: hashlib.sha256(text).hexdigest() for name, text in files.items()
    }
    records = [
        (name, row)
        for name, text in files.items()
        for row in csv.DictReader(io.StringIO(text.decode()))
    ]
    loaded_df = archives.load_downloaded_archives(spark, sample_dir).select(
        "archive_name", "lmk_key"
    )
    assert_same_rows(
        collect_rows(loaded_df), [(name, row["LMK_KEY"]) for name, row in records]
    )


def test_merge_records_rejection_reasons_and_overwrites_on_rerun(spark, tables, output):
    lines = [
        (1, "a", "k,1"),
        (2, "a", 'k,"1'),
        (3, "a", "k"),
        (4, "b", "k,1"),
        (5, "a", ""),
    ]
    lines.append((6, "a", to_csv_line(['x,"y"' * 50_000, 2])))
    folder = tables(
        archive_lines=lines, archive_listing=[("a", 1, "LMK_KEY,FLOOR_HEIGHT")]
    )
    for _ in range(2):
        core_df = archives.merge_archives(spark, folder, output)
        assert sorted(core_df.select("lmk_key", "floor_height").collect()) == [
            ("k", 1.0),
            ('x,"y"' * 50_000, 2.0),
        ]
    rejected_df = (
        Workspace(spark, output).read_table(archives.REJECTED_LINES_TABLE).frame
    )
    assert dict(rejected_df.select("line_id", "reason").collect()) == {
        2: "bad_quote",
        3: "field_count",
        4: "no_header",
    }


def test_csv_parts_round_trip_exactly(spark, data_dir, tmp_path, output):
    def normalize_missing(value):
        return (
            None
            if value in MISSING_MARKERS
            or (isinstance(value, float) and not math.isfinite(value))
            else value
        )

    certificates_df = InputTables(spark, data_dir).certificates()
    parts_dir = str(tmp_path / "parts")
    write_csv_parts(certificates_df.repartition(3), parts_dir)
    converted_df = archives.convert_csv_parts(spark, parts_dir, output)
    expected = [
        tuple(map(normalize_missing, row)) for row in collect_rows(certificates_df)
    ]
    assert_same_rows(
        collect_rows(converted_df.drop("lodgement_year")), expected, tolerance=0
    )
    expected_years = fetch_rows(
        data_dir, "SELECT lmk_key, lodgement_year FROM register"
    )
    assert_same_rows(
        collect_rows(converted_df.select("lmk_key", "lodgement_year")), expected_years
    )
    assert list(
        output.glob("tables/certificates_by_year/v*/lodgement_year=2019/*.parquet")
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_unparseable_numbers_in_csv_parts_become_null(spark, tmp_path, line_end):
    lines = [
        ",".join(CERTIFICATE_SCHEMA).upper(),
        to_csv_line(make_certificate("007", total_floor_area="large").values()),
    ]
    (tmp_path / "part.csv").write_bytes(
        "".join(line + line_end for line in lines).encode()
    )
    (row,) = archives.convert_csv_parts(spark, str(tmp_path)).collect()
    assert row.asDict() == make_certificate(
        "007", total_floor_area=None, lodgement_year=2010
    )
