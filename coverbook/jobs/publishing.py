"""Publish the loss ratio, risk, trend, lapse and lifetime value reports as stored tables.

Each table has all the report's columns, plus ``posicao`` to record its sort order. The jobs return
a digest with one row per stored row: its key, one count and one amount.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.concurrency import run_concurrently
from coverbook.functions.arithmetic import cast_decimals_to_double
from coverbook.jobs.loading import load_by_header, load_delivery
from coverbook.jobs.progress import ResumableRun
from coverbook.operators.top import with_row_number
from coverbook.plans.billing.lapse import lapse_risk, lapse_risk_top
from coverbook.plans.claims.trend import monthly_claims_recent, monthly_claims_trend
from coverbook.plans.loss.by_line import loss_ratio_by_line
from coverbook.plans.risk.ranking import customer_risk_ranking, customer_risk_top
from coverbook.plans.value.lifetime import customer_ltv, customer_ltv_top
from coverbook.sources import files
from coverbook.sources.book import Book
from coverbook.sources.delivery import Delivery


@dataclass(frozen=True)
class Report:
    """A report's name, its builder (taking a book and a reporting date) and its digest columns."""

    name: str
    build: Callable[[Book, date], DataFrame]
    digest: tuple[str, str, str]

    def rows(self, book: Book, as_of: date) -> DataFrame:
        """Build the report for storage, with decimals cast to double and a row number added."""
        return with_row_number(
            cast_decimals_to_double(self.build(book, as_of)), "posicao"
        )


_LOSS_RATIO = Report(
    "loss_ratio_by_line",
    lambda book, _: loss_ratio_by_line(book.policies, book.claims),
    ("ramo", "total_sinistros", "sinistralidade_pct"),
)
SHORT_REPORTS = (
    _LOSS_RATIO,
    Report(
        "customer_risk_top",
        lambda book, _: customer_risk_top(*book.core_tables()),
        ("cliente_id", "rank_risco", "total_sinistros_pagos"),
    ),
    Report(
        "monthly_claims_recent",
        lambda book, _: monthly_claims_recent(book.claims),
        ("mes", "qtd_sinistros", "media_movel_3m"),
    ),
    Report(
        "lapse_risk_top",
        lambda book, as_of: lapse_risk_top(book.policies, book.payments, as_of),
        ("apolice_id", "dias_sem_pagamento", "premio_anual"),
    ),
    Report(
        "customer_ltv_top",
        lambda book, _: customer_ltv_top(book.customers, book.policies),
        ("cliente_id", "total_apolices", "ltv_estimado"),
    ),
)
FULL_REPORTS = (
    _LOSS_RATIO,
    Report(
        "customer_risk_ranking",
        lambda book, _: customer_risk_ranking(*book.core_tables()),
        ("cliente_id", "rank_risco_geral", "taxa_inadimplencia_pct"),
    ),
    Report(
        "monthly_claims_trend",
        lambda book, _: monthly_claims_trend(book.claims),
        ("mes", "qtd_sinistros", "acumulado_ano"),
    ),
    Report(
        "lapse_risk",
        lambda book, as_of: lapse_risk(book.policies, book.payments, as_of),
        ("apolice_id", "dias_sem_pagamento", "receita_em_risco_acumulada"),
    ),
    Report(
        "customer_ltv",
        lambda book, _: customer_ltv(book.customers, book.policies),
        ("cliente_id", "total_apolices", "desvio_da_media"),
    ),
)


def _build_report_digest(report_dfs: dict[Report, DataFrame]) -> DataFrame:
    def select_digest_columns(report: Report) -> DataFrame:
        key, count, amount = map(F.col, report.digest)
        return report_dfs[report].select(
            F.lit(report.name).alias("relatorio"),
            "posicao",
            key.cast("string").alias("chave"),
            count.cast("long").alias("quantidade"),
            amount.alias("valor"),
        )

    return reduce(DataFrame.unionByName, map(select_digest_columns, report_dfs))


def summarize_delivery(
    delivery: Delivery,
    output_dir: str,
    as_of: date | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Load the CSV files and publish the five short reports, as of the given date or today.

    The loaded tables and quarantined records are also written to ``output_dir``. A rerun overwrites
    everything. If ``by_header`` is set, the files are read with :func:`load_by_header`.
    """
    as_of = as_of or date.today()
    book = Book(delivery.spark, output_dir)
    (load_by_header if by_header else load_delivery)(delivery, book)

    def publish(report: Report) -> DataFrame:
        return files.write_table(report.rows(book, as_of), output_dir, report.name)

    return _build_report_digest(run_concurrently(book.spark, SHORT_REPORTS, publish))


def publish_reports(
    book: Book,
    output_dir: str,
    as_of: date | None = None,
    reports: Sequence[Report] = FULL_REPORTS,
) -> DataFrame:
    """Publish the five full reports, as of the given date or today.

    A rerun after a failure writes only the missing reports. A rerun after a complete run, or after
    the date or the input tables have changed, overwrites them all.
    """
    as_of = as_of or date.today()
    run = ResumableRun(book, output_dir, as_of.isoformat())

    def publish(report: Report) -> DataFrame:
        return run.table(report.name, lambda: report.rows(book, as_of))

    digest = _build_report_digest(run_concurrently(book.spark, reports, publish))
    run.finish()
    return digest
