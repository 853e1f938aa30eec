from datetime import date

import pytest

from coverbook import schema
from coverbook.jobs import queries
from coverbook.sources.book import Book
from tests.support import (
    Interrupted,
    assert_same_rows,
    column,
    list_data_files,
    interrupt_after_write,
    make_rows,
    collect_tuples,
    write_book,
)

EARLY_DATE = date(2019, 1, 1)


@pytest.fixture
def book(tmp_path):
    """Write a book in which only customers 1 and 2 are dormant.

    Customer 3 has no registration date, 4 has an open claim, 5 has a null policy status and 6 has
    a recent instalment.
    """
    return write_book(
        tmp_path / "book",
        clientes=[
            {
                "cliente_id": customer_id,
                "data_cadastro": None if customer_id == 3 else EARLY_DATE,
            }
            for customer_id in range(1, 7)
        ],
        apolices=make_rows(
            "apolice_id cliente_id status",
            *[(20, 2, "Vencida")] * 2,
            *[
                (40, 4, "Cancelada"),
                (50, 5, None),
                (60, 6, "Vencida"),
                (70, 99, "Vencida"),
            ],
        ),
        sinistros=make_rows(
            "sinistro_id apolice_id status", (1, 20, "Negado"), (2, 40, "Em recurso")
        ),
        pagamentos=make_rows(
            "pagamento_id apolice_id data_vencimento",
            *[
                (1, 20, "2022-01-31"),
                (2, 60, "2022-02-01"),
                (3, None, None),
                (3, None, None),
            ],
        ),
    )


def test_interrupted_erasure_resumes_with_same_result(
    spark, book, tmp_path, monkeypatch
):
    remaining = Book(spark, tmp_path / "remaining")
    last_activity = date(2022, 1, 31)
    interrupt_after_write(monkeypatch, "remaining/sinistros")
    with pytest.raises(Interrupted):
        queries.dormant_customer_erasure(spark, book, remaining.folder)
    files_before_restart = list_data_files(remaining.path(schema.PAYMENTS))

    assert_same_rows(
        collect_tuples(queries.dormant_customer_erasure(spark, book, remaining.folder)),
        [
            ("clientes", 1, 1, EARLY_DATE, 1),
            ("clientes", 2, 2, last_activity, 1),
            ("apolices", 20, 2, last_activity, 2),
            ("sinistros", 1, 2, last_activity, 1),
            ("pagamentos", 1, 2, last_activity, 1),
        ],
    )
    assert list_data_files(remaining.path(schema.PAYMENTS)) == files_before_restart
    ids = [
        sorted(column(remaining.table(t), schema.key(t))) for t in schema.CORE_TABLES
    ]
    assert ids == [[3, 4, 5, 6], [40, 50, 60, 70], [2], [2, 3, 3]]
    assert queries.dormant_customer_erasure(spark, remaining.folder).isEmpty()


def test_rejects_same_input_and_output_path(spark, book):
    with pytest.raises(ValueError, match="cannot be rewritten"):
        queries.dormant_customer_erasure(spark, book, book)
