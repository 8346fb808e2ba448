"""Tests for reading source files. All file contents, valid or malformed, are synthetic."""

import csv
import io
import json
from datetime import date

import pytest

from reelmill.errors import MissingColumnError, MissingInputError
from reelmill.plans.deliveries import scans
from reelmill.schemas import CATALOG_COLUMNS
from reelmill.sources.catalog import scan_catalog_csv
from reelmill.sources.replay import write_catalog_csv
from reelmill.sources.scrape import scan_json_records
from reelmill.sources.split_records import CSV_RECORDS, read_records
from reelmill.sources.tables import read_table
from reelmill.sources.text_files import read_numbered_lines, read_whole_files
from tests.support import assert_same_rows, to_sorted_rows, run_sql, settings

CATALOG_HEADER = ",".join(CATALOG_COLUMNS)
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def write(directory, name: str, content: str) -> str:
    (directory / name).write_bytes(content.encode())
    return str(directory / name)


def test_scrape_scan_matches_stdlib_json_parser(spark, data_dir, store):
    expected, expected_rejects = [], []
    for name, delivered_on, content in run_sql(
        data_dir, "FROM wiki_files ORDER BY delivered_on, file_name"
    )[1]:
        try:
            elements = json.loads(content)
        except ValueError:
            elements = None
        if not isinstance(elements, list):
            expected_rejects.append((name, None, "not_array"))
            continue
        for element_no, page in enumerate(elements):
            if not isinstance(page, dict):
                expected_rejects.append((name, element_no, "not_object"))
                continue
            types = [type(value) for value in page.values()]
            url = page.get("url") if isinstance(page.get("url"), str) else None
            expected.append(
                (
                    name,
                    element_no,
                    delivered_on,
                    len(expected),
                    len(page),
                    types.count(type(None)),
                    types.count(list),
                    url,
                    page,
                )
            )

    scanned_rows = scans.wiki_files_scan(spark, data_dir).orderBy("scan_no").collect()
    assert [
        (*row[:-1], json.loads(row.record_json)) for row in scanned_rows
    ] == expected
    scans.read_scrape_files(read_table(spark, data_dir, "wiki_files"), store)
    for rejects_df in (
        store.read(scans.SCRAPE_QUARANTINE),
        scans.wiki_files_rejects(spark, data_dir),
    ):
        assert_same_rows(
            rejects_df.select("file_name", "element_no", "reason"), expected_rejects
        )


def test_catalog_scan_matches_stdlib_csv_parser(spark, data_dir, store):
    expected, expected_rejects = [], []
    for name, _, content in run_sql(data_dir, "FROM catalog_files")[1]:
        reader = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        header, *records = [record for record in reader if record] or [[]]
        if not set(CATALOG_COLUMNS) <= set(header):
            expected_rejects.append((name, "missing_column"))
            continue
        for record in records:
            if len(record) > len(header):
                expected_rejects.append((name, "too_many_fields"))
            else:
                expected.append(
                    (
                        name,
                        *(
                            dict(zip(header, record)).get(column) or None
                            for column in CATALOG_COLUMNS
                        ),
                    )
                )

    assert_same_rows(scans.catalog_csv_scan(spark, data_dir), expected)
    scans.read_catalog_files(read_table(spark, data_dir, "catalog_files"), store)
    for rejects_df in (
        store.read(scans.CATALOG_QUARANTINE),
        scans.catalog_csv_rejects(spark, data_dir),
    ):
        assert_same_rows(rejects_df.select("file_name", "reason"), expected_rejects)


@pytest.fixture(params=[{}, SMALL_SPLIT_CONF], ids=["whole files", "many blocks"])
def any_block_size(request, spark):
    with settings(spark, request.param):
        yield


def test_catalog_csv_round_trip(spark, data_dir, tmp_path):
    catalog_df = read_table(spark, data_dir, "film_catalog").repartition(3, "id")
    write_catalog_csv(catalog_df, str(tmp_path / "csv"))
    expected = [
        tuple(value or None for value in row[1:]) for row in to_sorted_rows(catalog_df)
    ]
    for split_size in ("20k", "128m"):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            assert [
                row[1:]
                for row in to_sorted_rows(
                    scan_catalog_csv(spark, str(tmp_path / "csv"))
                )
            ] == expected


def test_catalog_scan_resolves_columns_by_name_and_pads_short_records(spark, tmp_path):
    path = write(
        tmp_path,
        "catalog.csv",
        f'\ufeff{",".join(reversed(CATALOG_COLUMNS))},homepage\r\n\r\n12,"7,5"\r\n',
    )
    df = scan_catalog_csv(spark, path).select("vote_count", "vote_average", "adult")
    assert to_sorted_rows(df) == [("12", "7,5", None)]


@pytest.mark.parametrize(
    ("content", "cause"),
    [
        (f'{CATALOG_HEADER}\n"two\nlines"{",x" * 21}\n', "too many fields"),
        (CATALOG_HEADER.replace("adult", "age"), "spoiled.csv"),
    ],
    ids=["overlong record", "other header"],
)
def test_catalog_scan_fails_on_schema_mismatch_in_any_file(
    spark, tmp_path, content, cause
):
    write(tmp_path, "sound.csv", f"{CATALOG_HEADER}\n{'x' * 500}\n")
    write(tmp_path, "spoiled.csv", content)
    with pytest.raises(Exception, match=cause):
        scan_catalog_csv(spark, str(tmp_path)).select("id").collect()


def test_catalog_scan_is_independent_of_split_size(spark, tmp_path, any_block_size):
    multiline_field = "\n" * 10_050 + "x"
    long_field = "y" * 3000
    content = f'\n{CATALOG_HEADER}\nThe 12" Single,1\n"{multiline_field}",2\n\r\n{long_field},3\n7" disk,"a ""b"",\nc"'
    df = scan_catalog_csv(spark, write(tmp_path, "catalog.csv", content))
    expected = [
        ('The 12" Single', "1"),
        (multiline_field, "2"),
        (long_field, "3"),
        ('7" disk', 'a "b",\nc'),
    ]
    assert [row[1:3] for row in to_sorted_rows(df)] == expected


def test_record_can_span_multiple_splits(spark, tmp_path, any_block_size):
    records = [
        "a,b\r",
        '1,"' + 'a ""long"" line\r\n\n' * 300 + '"\r',
        '"x\ny","z\n"',
        "2,",
        '"left\nopen',
    ]
    actual = to_sorted_rows(
        read_records(
            spark, write(tmp_path, "long.csv", "\n".join(records)), CSV_RECORDS
        )
    )
    assert [row[1:] for row in actual] == [
        (text == records[0], text == records[-1], text) for text in records
    ]


@pytest.mark.parametrize(("scan", "column"), [(scan_catalog_csv, "imdb_id")])
def test_scan_error_includes_missing_file_or_column_name(spark, tmp_path, scan, column):
    with pytest.raises(MissingInputError, match="nowhere"):
        scan(spark, str(tmp_path / "nowhere"))
    with pytest.raises(MissingColumnError, match=column):
        scan(spark, write(tmp_path, "other.csv", "id,userId\n1,2\n"))


def test_line_order_is_preserved_across_splits_and_files(spark, tmp_path):
    lines_by_file = {
        name: [f'{{"n": "{name}{index}"}}\r' for index in range(num_lines)]
        for name, num_lines in (("a", 90), ("b", 200))
    }
    for name, lines in lines_by_file.items():
        write(tmp_path, name, "\n".join(lines))
    with settings(spark, SMALL_SPLIT_CONF):
        records = sorted(scan_json_records(spark, str(tmp_path)).collect())
        numbered_lines = to_sorted_rows(read_numbered_lines(spark, str(tmp_path)))
    assert len({record.record_no.block for record in records}) > 3
    assert [record.record_json for record in records] == lines_by_file[
        "a"
    ] + lines_by_file["b"]
    assert numbered_lines == [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]


def test_json_scan_supports_top_level_array(spark, tmp_path):
    path = write(tmp_path, "scrape.json", '[\n {"n": 1},\n "{}",\n {"n": 2}\n]')
    assert [
        text for _, text in to_sorted_rows(scan_json_records(spark, path, "array"))
    ] == ['{"n":1}', None, '{"n":2}']
    with pytest.raises(Exception, match="cut.json is not a complete JSON array"):
        scan_json_records(
            spark, write(tmp_path, "cut.json", '[{"n": 1}'), "array"
        ).collect()


def test_json_scan_reads_large_array_across_splits(spark, tmp_path, any_block_size):
    pages = [
        {"n": n, "text": '"},{\\' * (n % 7), "list": [[n], {"a": "]"}] * (n % 40)}
        for n in range(120)
    ]
    write(tmp_path, "a.json", json.dumps(pages, indent=1))
    write(tmp_path, "b.json", " [ ] ")
    assert [
        json.loads(text)
        for _, text in to_sorted_rows(scan_json_records(spark, str(tmp_path), "array"))
    ] == pages


@pytest.mark.parametrize(
    "content",
    ['[{"n": 1},]', "[1,,2]", "[1],[2]", '{"a": 1, "b": 2}', '[{"n": "1}, {}]'],
)
def test_json_scan_fails_on_malformed_array(spark, tmp_path, content):
    with pytest.raises(Exception, match="broken.json is not a complete JSON array"):
        scan_json_records(
            spark, write(tmp_path, "broken.json", content), "array"
        ).collect()


def test_delivery_date_is_parsed_from_file_name(spark, tmp_path):
    path = write(tmp_path, "pages-2025-01-09-003.json", "[\n]\n")
    assert to_sorted_rows(read_whole_files(spark, path)) == [
        ("pages-2025-01-09-003.json", date(2025, 1, 9), "[\n]\n")
    ]


def test_duplicate_daily_file_names_raise_error(spark, tmp_path):
    for day in ("monday", "tuesday"):
        (tmp_path / day).mkdir()
        write(tmp_path / day, "votes.csv", "1\n")
    with pytest.raises(Exception, match="two files are named votes.csv"):
        read_numbered_lines(spark, f"{tmp_path}/*")
