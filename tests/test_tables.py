"""Tests for file-based tables: idempotent writes, partition isolation and crash recovery."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.builders import at, make_dataframe
from tests.comparison import list_parquet_files, to_sorted_tuples
from tests.faults import InjectedFailure, stopping_once
from weatherstream.plans.merging import (
    INCREMENT_COLUMNS,
    IncrementId,
    merge_totals,
    plus,
    upsert_with_report,
)
from weatherstream.sources.tables import TableSpec, Table, partition_by_day

COLUMNS = {"key": "string", "time": "timestamp_ntz", "value": "bigint"}
DAILY_LAYOUT = TableSpec("daily", COLUMNS, [partition_by_day("time")])
TODAY, TOMORROW = at(0), at(1440)
STORED_ROWS = [("a", TODAY, 1), ("b", TOMORROW, 2), ("c", None, 3)]


@pytest.fixture
def table(spark, tmp_path):
    table = DAILY_LAYOUT.under(str(tmp_path))
    table.append(make_dataframe(spark, COLUMNS, STORED_ROWS))
    return table


def test_unwritten_table_is_empty(spark, tmp_path):
    table = DAILY_LAYOUT.under(str(tmp_path))
    assert table.read(spark).isEmpty()
    table.create(spark)
    assert table.read(spark).dtypes == list(COLUMNS.items())


def test_replace_preserves_other_partitions(spark, table):
    table.replace(make_dataframe(spark, COLUMNS, [("z", TODAY, 9)]))
    assert to_sorted_tuples(table.read(spark)) == [*STORED_ROWS[1:], ("z", TODAY, 9)]


def test_read_from_prunes_partitions(spark, table):
    recent = table.read_from(spark, TOMORROW.date())
    assert (
        to_sorted_tuples(recent) == [STORED_ROWS[1]] and len(recent.inputFiles()) == 1
    )


def test_delete_can_empty_a_partition(spark, table):
    table.delete(
        make_dataframe(spark, COLUMNS, [STORED_ROWS[0], STORED_ROWS[2]]), ["key"]
    )
    assert to_sorted_tuples(table.read(spark)) == [STORED_ROWS[1]]


def test_only_missing_keys_are_inserted(spark, table):
    for _ in range(2):
        table.insert_missing(
            make_dataframe(spark, COLUMNS, [("c", None, 9), ("d", TODAY, 4)]), ["key"]
        )
    assert to_sorted_tuples(table.read(spark)) == [*STORED_ROWS, ("d", TODAY, 4)]


def test_upsert_reports_all_rows_and_rewrites_only_affected_partitions(spark, table):
    unaffected_partition = Path(table.location, "day=2025-10-27")
    files_before = list_parquet_files(unaffected_partition)
    source = make_dataframe(
        spark, COLUMNS, [("a", TODAY, None), ("c", None, 3), ("d", TODAY, 4)]
    )
    report = upsert_with_report(table, source, ["key"])
    assert to_sorted_tuples(
        report.select("key", "value", "action", "changed_columns")
    ) == [
        ("a", None, "updated", "value"),
        ("b", 2, "kept", None),
        ("c", 3, "unchanged", None),
        ("d", 4, "inserted", None),
    ]
    assert to_sorted_tuples(table.read(spark)) == to_sorted_tuples(
        report.select(*COLUMNS)
    )
    assert list_parquet_files(unaffected_partition) == files_before


def test_upsert_looks_up_affected_partitions_once(spark, table, monkeypatch):
    original_touched_by, calls = Table._touched_by, []

    def touched_by_spy(self, df):
        calls.append(df)
        return original_touched_by(self, df)

    monkeypatch.setattr(Table, "_touched_by", touched_by_spy)
    report = upsert_with_report(
        table, make_dataframe(spark, COLUMNS, [("a", TODAY, 9)]), ["key"]
    )
    assert dict(to_sorted_tuples(report.select("key", "action"))) == dict(
        a="updated", b="kept", c="kept"
    )
    assert len(calls) == 1


def test_next_write_completes_interrupted_merge(spark, table):
    with stopping_once(Table, "_finish_swap"), pytest.raises(InjectedFailure):
        table.upsert(make_dataframe(spark, COLUMNS, [("d", TODAY, 4)]), ["key"])
    for partition_file in list_parquet_files(Path(table.location, "day=2025-10-26")):
        partition_file.unlink()
    table.append(make_dataframe(spark, COLUMNS, [("e", TODAY, 5)]))
    table.recover(spark)
    assert to_sorted_tuples(table.read(spark)) == [
        *STORED_ROWS,
        ("d", TODAY, 4),
        ("e", TODAY, 5),
    ]


def test_rewrite_partition_compacts_to_one_file(spark, table):
    table.append(make_dataframe(spark, COLUMNS, [("d", TODAY, 4), ("e", TODAY, 5)]))
    for day in (TODAY.date(), date(1999, 1, 1)):
        table.rewrite_partition(spark, day, lambda df: df.filter("value < 5"))
    assert to_sorted_tuples(table.read(spark)) == [*STORED_ROWS, ("d", TODAY, 4)]
    assert len(list_parquet_files(table.location)) == 3


def test_string_length_limits_are_enforced_in_code_points(spark, tmp_path):
    table = replace(DAILY_LAYOUT, limits={"key": 2}).under(str(tmp_path))
    table.append(make_dataframe(spark, COLUMNS, [("😀😀", TODAY, 1)]))
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        table.append(make_dataframe(spark, COLUMNS, [("abc", TODAY, 1)]))
    assert spark.table(table.sql_name).count() == 1


def test_merge_totals_applies_each_increment_once(spark, tmp_path):
    table = replace(DAILY_LAYOUT, columns={**COLUMNS, **INCREMENT_COLUMNS}).under(
        str(tmp_path)
    )
    increments = {
        1: [("a", TODAY, 1), ("b", TODAY, None), (None, None, 5)],
        2: [("a", TODAY, 10), ("c", TODAY, 7), (None, None, None)],
    }
    for batch_id in (1, 2, 2, 1):
        df = make_dataframe(spark, COLUMNS, increments[batch_id])
        merge_totals(
            table,
            df,
            IncrementId("job", batch_id),
            ["key", "time"],
            {"value": plus},
            {},
        )
    assert all(len(row.increments) == 1 for row in table.read(spark).collect())
    totals = to_sorted_tuples(table.read(spark).select("key", "value"))
    assert totals == [(None, 5), ("a", 11), ("b", None), ("c", 7)]
