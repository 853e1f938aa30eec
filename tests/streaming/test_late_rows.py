"""Check streaming output between micro-batches when rows arrive late or out of order."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from coverbook.schema import CLAIMS, PAYMENTS, POLICIES, POLICY_CHANGES
from coverbook.sources.book import Book
from coverbook.streaming import changes, claims, feeds
from coverbook.streaming.job import STATE_STORE_DEFAULTS
from tests.support import make_arrow_table, make_dataframe, make_rows, collect_tuples


class StreamInputDirectory:
    def __init__(self, spark, folder, table):
        self.folder, self.table = folder / table, table
        self.folder.mkdir()
        self.stream = feeds.read_folder_stream(spark, self.folder, table)

    def deliver(self, rows):
        """Write a Parquet file with a modification time one year before the previous file's."""
        file_count = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_count}.parquet"
        pq.write_table(make_arrow_table(self.table, rows), path)
        mtime = datetime(2024 - file_count, 1, 1).timestamp()
        os.utime(path, (mtime, mtime))


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: StreamInputDirectory(spark, tmp_path, table)


def test_late_arriving_claim_merges_two_bursts(spark, tmp_path, inbox):
    source = inbox(CLAIMS)
    job = claims.ClaimBursts(spark, tmp_path / "job")

    def process_claims(*claim_rows):
        source.deliver(
            make_rows("sinistro_id data_ocorrencia", *claim_rows, apolice_id=1)
        )
        return sorted(
            collect_tuples(job.catch_up(source.stream), "inicio", "qtd_sinistros")
        )

    initial_claims = [
        (1, "2023-01-01"),
        (2, "2023-01-02"),
        (3, "2023-03-03"),
        (4, "2023-03-03"),
    ]
    assert process_claims(*initial_claims) == [
        (date(2023, 1, 1), 2),
        (date(2023, 3, 3), 2),
    ]
    assert process_claims((5, "2023-02-01"), initial_claims[0]) == [
        (date(2023, 1, 1), 5)
    ]


def test_late_arriving_default_flags_previously_processed_claim(spark, tmp_path, inbox):
    claims_source = inbox(CLAIMS)
    payments_source = inbox(PAYMENTS)
    job = claims.ClaimsAfterDefault(spark, tmp_path / "job")
    claims_source.deliver(
        make_rows("sinistro_id data_ocorrencia", (1, "2023-03-02"), apolice_id=1)
    )
    assert job.catch_up(claims_source.stream, payments_source.stream).isEmpty()

    due_dates = enumerate(["2022-12-31", "2023-01-01", "2023-03-02", "2023-03-03"])
    defaulted_payment = {"apolice_id": 1, "valor": 5, "status": "Inadimplente"}
    payments_source.deliver(
        make_rows("pagamento_id data_vencimento", *due_dates, **defaulted_payment)
    )
    flagged_df = job.catch_up(claims_source.stream, payments_source.stream)
    assert collect_tuples(flagged_df) == [
        (1, 1, date(2023, 3, 2), 2, date(2023, 3, 2), 10)
    ]


def test_ltv_follows_policy_transfer_and_stale_update_does_not_undo_delete(
    spark, tmp_path, inbox
):
    policy = {"apolice_id": 1, "premio_anual": 100, "status": "Ativa"}
    snapshot_df = make_dataframe(spark, POLICIES, [policy | {"cliente_id": 1}])
    source = inbox(POLICY_CHANGES)
    job = changes.CustomerValues(snapshot_df, tmp_path / "job")

    def process_change(*change):
        source.deliver(
            make_rows("movimento_id operacao cliente_id alterado_em", change, **policy)
        )
        return collect_tuples(job.catch_up(source.stream), "cliente_id", "ltv_estimado")

    assert collect_tuples(job.read(), "cliente_id", "ltv_estimado") == [(1, 100)]
    assert process_change(1, "U", 2, "2024-02-01") == [(2, 100)]
    assert process_change(2, "D", None, "2024-04-01") == []
    assert process_change(3, "U", 3, "2024-03-01") == []


def test_replay_runs_multiple_batches_and_restores_session_config(
    spark, odd_book, tmp_path
):
    book = Book(spark, odd_book)
    job = claims.PaidClaimsByMonth(spark, tmp_path)
    query = job.start(
        feeds.replay_table(book, CLAIMS, tmp_path), every="100 milliseconds"
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert job.months.version == feeds.REPLAY_BATCHES
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)
    assert list(tmp_path.rglob("*.changelog"))
