from datetime import date

import pytest

from coverbook.jobs import backfill, queries
from coverbook.jobs.backfill import backfill_lapse_history
from coverbook.sources.book import Book
from tests.support import assert_matches_reference_sql, list_data_files

JUNE, JULY = date(2023, 6, 30), date(2023, 7, 31)


def files_by_date(folder):
    return {
        path.name[-10:]: list_data_files(path)
        for path in (folder / backfill.HISTORY_TABLE).iterdir()
    }


def test_restart_backfills_only_missing_and_incomplete_partitions(
    spark, odd_book, tmp_path, monkeypatch
):
    monkeypatch.setattr(backfill, "DATES_PER_SCAN", 5)
    backfill_lapse_history(Book(spark, odd_book), tmp_path, JUNE, JULY)
    (tmp_path / backfill.HISTORY_TABLE / f"data_base={JULY}" / "_SUCCESS").unlink()
    before = files_by_date(tmp_path)

    history = queries.lapse_risk_backfill(spark, odd_book, tmp_path)
    assert_matches_reference_sql(history, queries.lapse_risk_backfill, odd_book)
    after = files_by_date(tmp_path)
    assert [day for day in after if after[day] == before.get(day)] == [str(JUNE)]


def test_rerun_overwrites_only_target_partition_even_with_empty_input(
    spark, odd_book, empty_book, tmp_path
):
    backfill_lapse_history(Book(spark, odd_book), tmp_path, JUNE, JULY)
    before = files_by_date(tmp_path)
    history = backfill_lapse_history(
        Book(spark, empty_book), tmp_path, JULY, JULY, rerun=True
    )
    assert history.isEmpty()
    assert files_by_date(tmp_path)[str(JUNE)] == before[str(JUNE)]


def test_rejects_date_range_without_month_end(spark, odd_book, tmp_path):
    with pytest.raises(ValueError, match="No month ends"):
        backfill_lapse_history(Book(spark, odd_book), tmp_path, JULY, JUNE)
