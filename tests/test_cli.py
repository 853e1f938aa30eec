import pytest

from coverbook.cli import main
from coverbook.jobs import backfill, publishing
from coverbook.schema import CORE_TABLES
from coverbook.sources.book import Book


def run(*args):
    main([str(arg) for arg in args])


def test_end_to_end_from_csv_export_to_published_reports(
    spark, sample_book, tmp_path, capsys
):
    csv_dir = tmp_path / "csv"
    book_dir = tmp_path / "book"
    reports_dir = tmp_path / "reports"
    run("export", sample_book, csv_dir)
    run("summarize", csv_dir, book_dir, "--as-of", "2024-02-01", "--by-header")
    stdout = capsys.readouterr().out
    assert "Residencial" in stdout and "percentil_ltv_segmento" in stdout
    counts = [
        spark.read.parquet(str(book_dir / r.name)).count()
        for r in publishing.SHORT_REPORTS
    ]
    assert counts[1:] == [10, 12, 10, 10]
    for table in CORE_TABLES:
        assert (
            spark.table(table).count() == Book(spark, sample_book).table(table).count()
        )

    run("publish", book_dir, reports_dir)
    run(
        "backfill",
        book_dir,
        reports_dir,
        "--first",
        "2023-01-01",
        "--last",
        "2023-02-28",
    )
    run("query", book_dir, reports_dir, "masked_customer_export")
    expected = {report.name for report in publishing.FULL_REPORTS}
    actual = {path.name for path in reports_dir.glob("[a-z]*")}
    assert actual == expected | {
        backfill.HISTORY_TABLE,
        "masked_customer_export",
        "clientes",
    }


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("load", tmp_path / "nowhere", tmp_path / "book")
    assert "No input for table clientes" in capsys.readouterr().err
