import pytest

from coverbook import schema
from coverbook.jobs import cleaning, queries
from coverbook.operators import skew, width
from coverbook.sources.book import Book
from tests.support import (
    assert_same_rows,
    make_rows,
    measure_rows_read,
    collect_tuples,
    write_book,
)


def test_every_row_is_classified_exactly_once(spark, tmp_path):
    policies = [(1, 1, "ATIVA", 10), (1, 1, "ATIVA", 10), (2, 9, "?", None)]
    book = write_book(
        tmp_path,
        clientes=[{"cliente_id": 1}],
        apolices=make_rows("apolice_id cliente_id status premio_anual", *policies),
        sinistros=make_rows(
            "sinistro_id apolice_id valor_pago", (1, 2, 5), (1, 2, 5), (1, 2, 5)
        ),
        pagamentos=make_rows(
            "pagamento_id apolice_id valor", (1, 1, -3), (2, None, 4), status="pago "
        ),
    )
    assert_same_rows(
        collect_tuples(queries.clean_book_publish(spark, book)),
        [
            ("clientes", "mantida", None, 1, 0.0),
            ("apolices", "mantida", "Ativa", 1, 10.0),
            ("apolices", "copia", "Ativa", 1, 10.0),
            ("apolices", "orfa", "?", 1, 0.0),
            ("sinistros", "cascata", None, 1, 5.0),
            ("sinistros", "copia", None, 2, 10.0),
            ("pagamentos", "mantida", "Pago", 1, -3.0),
            ("pagamentos", "orfa", "Pago", 1, 4.0),
        ],
    )


def test_cleaning_is_idempotent(spark, odd_book, tmp_path):
    first_pass = Book(spark, tmp_path / "once")
    second_pass = Book(spark, tmp_path / "twice")
    cleaning.publish_clean_book(Book(spark, odd_book), first_pass.folder)
    summary = cleaning.publish_clean_book(first_pass, second_pass.folder)
    assert set(collect_tuples(summary, "destino")) == {(cleaning.KEPT,)}
    for table in schema.CORE_TABLES:
        assert_same_rows(
            collect_tuples(second_pass.table(table)),
            collect_tuples(first_pass.table(table)),
        )


def test_nothing_is_published_on_primary_key_conflict(spark, tmp_path):
    book = write_book(
        tmp_path / "raw", clientes=make_rows("cliente_id estado", (1, "SP"), (1, "RJ"))
    )
    with pytest.raises(
        cleaning.BookIntegrityError, match="clientes share cliente_id 1"
    ):
        queries.clean_book_publish(spark, book, tmp_path / "clean")
    assert not (tmp_path / "clean").exists()


@pytest.mark.parametrize("second", [(1, 2, 5), (1, 1, 6), (1, 1, None)])
def test_rejects_conflicting_instalments_with_same_id(spark, tmp_path, second):
    book = write_book(
        tmp_path,
        clientes=[{"cliente_id": 1}],
        apolices=make_rows("apolice_id cliente_id", (1, 1), (2, 1)),
        pagamentos=make_rows("pagamento_id apolice_id valor", (1, 1, 5), second),
    )
    with pytest.raises(
        cleaning.BookIntegrityError, match="pagamentos share pagamento_id 1"
    ):
        queries.clean_book_publish(spark, book)


@pytest.mark.parametrize("rows_per_task", [width.ROWS_PER_TASK, 48])
def test_quarantine_counts_hot_key_duplicates_and_null_foreign_keys(
    spark, tmp_path, configure, monkeypatch, rows_per_task
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(width, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(
        skew, "MAX_ROWS_PER_SHARE", rows_per_task // skew.SHARES_PER_PARTITION
    )
    duplicates = [(1, 1, "Pago"), (1, 1, "PAGO"), (2, None, None)] * 100
    other_rows = [
        (3, 2, ""),
        (3, 2, ""),
        (4, 9, None),
        *((i, 1, None) for i in range(5, 205)),
    ]
    book = write_book(
        tmp_path / "raw",
        clientes=[{"cliente_id": 1}] * 2,
        apolices=make_rows("apolice_id cliente_id", (1, 1), (2, None)),
        pagamentos=make_rows(
            "pagamento_id apolice_id status", *duplicates, *other_rows
        ),
    )
    clean_book = Book(spark, tmp_path / "clean")
    cleaning.publish_clean_book(Book(spark, book), clean_book.folder)
    quarantine = spark.read.parquet(clean_book.path(cleaning.QUARANTINE_TABLE))
    assert_same_rows(
        collect_tuples(
            quarantine,
            "tabela",
            "pagamento_id",
            "apolice_id",
            "status",
            "destino",
            "linhas",
        ),
        [
            ("clientes", None, None, None, "copia", 1),
            ("apolices", None, 2, None, "orfa", 1),
            ("pagamentos", 1, 1, "Pago", "copia", 199),
            ("pagamentos", 2, None, None, "copia", 99),
            ("pagamentos", 2, None, None, "orfa", 1),
            ("pagamentos", 3, 2, "", "copia", 1),
            ("pagamentos", 3, 2, "", "cascata", 1),
            ("pagamentos", 4, 9, None, "orfa", 1),
        ],
    )
    assert_same_rows(
        collect_tuples(clean_book.payments, "pagamento_id"),
        [(i,) for i in (1, *range(5, 205))],
    )


def test_instalments_are_scanned_at_most_seven_times(spark, tmp_path):
    row_count = 2_000
    payments = [(i, 1 + i % 2) for i in [*range(row_count - 1), 0]]
    book = write_book(
        tmp_path,
        clientes=[{"cliente_id": 1}],
        apolices=make_rows("apolice_id cliente_id", (1, 1), (2, None)),
        pagamentos=make_rows("pagamento_id apolice_id", *payments),
    )
    rows_read = measure_rows_read(
        spark, lambda: queries.clean_book_publish(spark, book).collect()
    )
    assert 0 < rows_read // row_count <= 7
