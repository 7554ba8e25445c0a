"""Test reading and loading city files. All cities are synthetic."""

import os

import pytest

from tests import builders
from tests.comparison import to_sorted_tuples
from weatherstream.errors import RejectedInputError
from weatherstream.plans.cities import load_new_cities, refresh_cities
from weatherstream.schemas import CITY_LINE_COLUMNS
from weatherstream.sources.city_files import read_lines

CSV_FILES = [
    [
        "header",
        "Old,1,1,Aland,,,,1,",
        "New,north,1,Aland,,,,2,",
        "",
        "New,1,1,Aland,,,,3,",
    ],
    ["header", "New,1,1,Aland,,,,4,", "New,1,1,Aland,,,,5,", "New,1,1,Bland,,,,6,"],
]


@pytest.fixture
def lines(spark):
    rows = [
        (file_id, line_no, f"{file_id}.csv", text)
        for file_id, file_lines in enumerate(CSV_FILES)
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return builders.make_dataframe(spark, CITY_LINE_COLUMNS, rows)


@pytest.mark.parametrize(
    ("load", "populations"),
    [(load_new_cities, [3, 6, 99]), (refresh_cities, [4, 6, 1])],
)
def test_load_is_idempotent(spark, site, lines, load, populations):
    site.cities.append(
        builders.cities(spark, builders.city("Old", 0, 0, population=99))
    )
    for _ in range(2):
        load(lines, site.cities, site.rejected_lines)
        stored_rows = to_sorted_tuples(
            site.cities.read(spark).select("city", "country", "population")
        )
        assert [population for *_, population in stored_rows] == populations
        rejected_df = site.rejected_lines.read(spark).select(
            "file_id", "line_no", "reason"
        )
        assert to_sorted_tuples(rejected_df) == [(0, 3, "bad_number")]


def test_strict_load_writes_nothing_if_any_line_is_invalid(spark, site, lines):
    with pytest.raises(RejectedInputError, match="line_no=3.*bad_number"):
        load_new_cities(lines, site.cities, site.rejected_lines, strict=True)
    assert site.cities.read(spark).isEmpty()


def test_lines_are_numbered_across_splits_and_files_in_download_order(spark, tmp_path):
    downloads = {
        "z.csv": [f"line {number} é" for number in range(3000)],
        "a.csv": ["x", "", "y"],
    }
    for mtime, (name, file_lines) in enumerate(downloads.items(), start=10**9):
        (tmp_path / name).write_bytes("\r\n".join(file_lines).encode())
        os.utime(tmp_path / name, (mtime, mtime))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    lines_df = read_lines(small_split_session, str(tmp_path)).select(
        "file_id", "line_no", "line_text"
    )
    assert to_sorted_tuples(lines_df) == [
        (file_id, line_no, text)
        for file_id, file_lines in enumerate(downloads.values(), start=1)
        for line_no, text in enumerate(file_lines, start=1)
    ]
