from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverbook.models import claims, queries, retention
from coverbook.models.queries import HOLD_OUT_FROM, HOLD_OUT_INSTALMENTS_FROM
from coverbook.schema import CLAIMS, POLICIES
from coverbook.sources.book import Book
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_rows,
    run_sql,
    collect_tuples,
)

SCORED_ROWS_SQL = {
    queries.claim_denial_model: """
        SELECT DISTINCT sinistro_id, if(status IN ('Pago', 'Negado'), status = 'Negado', NULL)
        FROM sinistros
        WHERE status IN ('Em análise', 'Em recurso')
            OR status IN ('Pago', 'Negado') AND data_ocorrencia >= '2023-01-01'
    """,
    queries.claim_fraud_model: """
        SELECT DISTINCT
            sinistro_id,
            sinistro_id IN (SELECT sinistro_id FROM investigacoes) IS TRUE,
            sinistro_id IN (SELECT sinistro_id FROM investigacoes WHERE resultado = 'Fraude')
                IS TRUE
        FROM sinistros WHERE data_ocorrencia >= '2023-01-01'
    """,
    queries.claim_payout_model: """
        SELECT DISTINCT sinistro_id, valor_pago::DOUBLE FROM sinistros
        WHERE status = 'Pago' AND valor_pago > 0 AND data_ocorrencia >= '2023-01-01'
    """,
    queries.policy_cancellation_model: """
        SELECT DISTINCT apolice_id, ramo, status = 'Cancelada' FROM apolices
        WHERE status IN ('Ativa', 'Vencida', 'Cancelada') AND data_inicio >= '2023-01-01'
    """,
    queries.instalment_default_model: """
        SELECT DISTINCT pagamento_id, apolice_id, status = 'Inadimplente' FROM pagamentos
        WHERE status IN ('Pago', 'Atrasado', 'Inadimplente') AND data_vencimento >= '2023-08-01'
    """,
}


@pytest.mark.parametrize("query", SCORED_ROWS_SQL)
def test_scores_every_holdout_row_on_dirty_data(spark, odd_book, query):
    predictions = collect_tuples(query(spark, odd_book))
    assert_same_rows(
        [row[:-1] for row in predictions], run_sql(odd_book, SCORED_ROWS_SQL[query])[1]
    )
    upper_bound = np.inf if query is queries.claim_payout_model else 1
    assert predictions and all(0 < row[-1] < upper_bound for row in predictions)


@pytest.mark.parametrize(
    ("query", "lowest_auc"),
    [
        (queries.claim_denial_model, 0.66),
        (queries.policy_cancellation_model, 0.65),
        (queries.instalment_default_model, 0.64),
    ],
)
def test_holdout_predictions_meet_min_auc_and_are_calibrated(
    spark, sample_book, query, lowest_auc
):
    predictions = query(spark, sample_book).toArrow().to_pandas().iloc[:, -2:].dropna()
    labels = predictions.iloc[:, 0].astype(bool)
    probabilities = predictions.probabilidade
    positives = labels.sum()
    negatives = (~labels).sum()
    auc = (probabilities.rank()[labels].mean() - (positives + 1) / 2) / negatives
    assert min(positives, negatives) >= 150 and auc >= lowest_auc
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_payout_model_outperforms_geometric_mean_baseline(spark, sample_book):
    _, log_paid, log_predicted = np.log(
        collect_tuples(queries.claim_payout_model(spark, sample_book))
    ).T
    _, [(log_baseline,)] = run_sql(
        sample_book,
        """
        SELECT avg(ln(valor_pago)) FROM (SELECT DISTINCT * FROM sinistros)
        WHERE status = 'Pago' AND valor_pago > 0 AND data_ocorrencia < '2023-01-01'
        """,
    )
    assert np.mean((log_predicted - log_paid) ** 2) <= 0.8 * np.mean(
        (log_baseline - log_paid) ** 2
    )


def swap_statuses(df, date_col, start_date, status_a, status_b):
    """Swap two status values in rows dated on or after ``start_date``."""
    status = F.col("status")
    in_range = F.col(date_col) >= start_date
    swapped = F.when(in_range & (status == status_a), status_b).when(
        in_range & (status == status_b), status_a
    )
    return df.withColumn("status", swapped.otherwise(status))


def assert_same_probabilities(*scored_dfs):
    assert_same_rows(
        *(collect_tuples(df, df.columns[0], "probabilidade") for df in scored_dfs)
    )


def test_claim_denial_model_has_no_target_leakage(spark, odd_book):
    book = Book(spark, odd_book)
    swapped_df = swap_statuses(
        book.claims, "data_ocorrencia", HOLD_OUT_FROM, "Pago", "Negado"
    )
    assert_same_probabilities(
        claims.claim_denial_model(book.policies, book.claims, HOLD_OUT_FROM),
        claims.claim_denial_model(
            book.policies,
            swapped_df.drop("valor_pago", "dias_resolucao"),
            HOLD_OUT_FROM,
        ),
    )


def test_policy_cancellation_model_has_no_target_leakage(spark, odd_book):
    book = Book(spark, odd_book)
    swapped_df = swap_statuses(
        book.policies, "data_inicio", HOLD_OUT_FROM, "Ativa", "Cancelada"
    )
    assert_same_probabilities(
        retention.policy_cancellation_model(
            book.customers, book.policies, HOLD_OUT_FROM
        ),
        retention.policy_cancellation_model(book.customers, swapped_df, HOLD_OUT_FROM),
    )


def test_default_model_has_no_leakage_from_same_day_or_later_instalments(
    spark, odd_book
):
    book = Book(spark, odd_book)
    hot_due_date = date(2023, 9, 1)
    due_payments_df = book.payments.filter(F.col("data_vencimento") <= hot_due_date)

    def score_payments(payments_df):
        return retention.instalment_default_model(
            book.customers,
            book.policies.drop("status"),
            payments_df,
            HOLD_OUT_INSTALMENTS_FROM,
        ).join(due_payments_df, "pagamento_id", "left_semi")

    swapped_df = swap_statuses(
        book.payments, "data_vencimento", hot_due_date, "Pago", "Inadimplente"
    )
    assert_same_probabilities(score_payments(book.payments), score_payments(swapped_df))


@pytest.mark.parametrize(("history", "chance"), [([], 1 / 2), (["Pago"] * 3, 1 / 5)])
def test_insufficient_training_data_falls_back_to_smoothed_base_rate(
    spark, history, chance
):
    statuses = enumerate([*history, "Em análise"])
    rows = make_rows("sinistro_id status", *statuses, data_ocorrencia="2020-01-01")
    scored_df = claims.claim_denial_model(
        make_dataframe(spark, POLICIES),
        make_dataframe(spark, CLAIMS, rows),
        HOLD_OUT_FROM,
    )
    assert collect_tuples(scored_df) == [(len(history), None, pytest.approx(chance))]
