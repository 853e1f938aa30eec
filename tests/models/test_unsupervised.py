import random
from datetime import date, timedelta

import numpy as np
import pytest

from coverbook.models import anomalies, clusters, queries
from coverbook.schema import CLAIMS, CUSTOMERS, PAYMENTS, POLICIES
from tests.support import (
    assert_same_rows,
    column,
    make_dataframe,
    make_rows,
    run_sql,
    collect_tuples,
)

CUSTOMER_FEATURES_SQL = """
    WITH held AS (SELECT DISTINCT * FROM apolices)
    SELECT cliente_id, score_risco, greatest(ltv, 0)::DOUBLE, coalesce(claims, 0), coalesce(rate, 0)
    FROM clientes
    LEFT JOIN (
        SELECT cliente_id, sum(premio_anual) AS ltv
        FROM held WHERE status IN ('Ativa', 'Vencida') GROUP BY ALL
    ) USING (cliente_id)
    LEFT JOIN (
        SELECT cliente_id, count(DISTINCT sinistro_id) AS claims
        FROM held JOIN sinistros USING (apolice_id) GROUP BY ALL
    ) USING (cliente_id)
    LEFT JOIN (
        SELECT cliente_id, count(*) FILTER (billed.status = 'Inadimplente') / count(*) AS rate
        FROM held JOIN (SELECT DISTINCT * FROM pagamentos) AS billed USING (apolice_id) GROUP BY ALL
    ) USING (cliente_id)
    WHERE score_risco IS NOT NULL
"""


def test_clusters_are_compact_and_assign_points_to_nearest_centroid(spark, any_book):
    actual = collect_tuples(queries.customer_clusters(spark, any_book))
    assert_same_rows(
        [row[:-1] for row in actual], run_sql(any_book, CUSTOMER_FEATURES_SQL)[1]
    )

    _, risk_score, ltv, claim_count, default_rate, labels = np.array(actual, float).T
    points = np.column_stack(
        [np.log1p(ltv), risk_score, np.log1p(claim_count), default_rate]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(sq_distances.argmin(axis=1) + 1 == labels) >= 0.98
    assert (
        sq_distances[np.arange(len(labels)), labels.astype(int) - 1].sum()
        <= (points**2).sum() / 2
    )
    assert centroids[0, 0] > centroids[-1, 0]


@pytest.mark.parametrize("scores", [[4], [4, 4, 4], [1, 1, 9]])
def test_handles_fewer_distinct_points_than_clusters(spark, scores):
    customers_df = make_dataframe(
        spark, CUSTOMERS, make_rows("cliente_id score_risco", *enumerate(scores))
    )
    empty_dfs = (make_dataframe(spark, name) for name in (POLICIES, CLAIMS, PAYMENTS))
    labels = column(clusters.customer_clusters(customers_df, *empty_dfs), "grupo")
    assert len(labels) == len(scores) and set(labels) == set(
        range(1, len(set(scores)) + 1)
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng, keys = random.Random(0), range(600)
    coverage = {
        "data_inicio": "2023-01-01",
        "data_fim": "2024-01-01",
        "importancia_segurada": 90_000,
    }
    policies = [{"apolice_id": key, "ramo": "Auto"} | coverage for key in keys]
    payments = make_rows(
        "pagamento_id apolice_id",
        *zip(keys, keys),
        data_vencimento="2022-12-01",
        status="Pago",
    )
    claims = [
        {
            "sinistro_id": key,
            "apolice_id": key,
            "causa": rng.choice(["Colisão", "colisao "]),
            "valor_reclamado": rng.randrange(2_000, 6_000),
            "data_ocorrencia": date(2023, 3, 1) + timedelta(rng.randrange(200)),
        }
        for key in keys
    ]
    for key in (0, 4):
        claims[key]["valor_reclamado"] = 85_000
    for key in (1, 4):
        claims[key]["data_ocorrencia"] = "2022-12-20"
    claims[2]["causa"] = "Falecimento"
    payments[3]["status"] = "Inadimplente"

    scores_df = anomalies.claim_anomaly_scores(
        make_dataframe(spark, CUSTOMERS),
        make_dataframe(spark, POLICIES, policies),
        make_dataframe(spark, CLAIMS, claims),
        make_dataframe(spark, PAYMENTS, payments),
    )
    top_anomaly, *next_four = scores_df.orderBy("score_anomalia", ascending=False).take(
        5
    )
    assert (top_anomaly.sinistro_id, top_anomaly.percentil) == (4, 100)
    reasons = {row.sinistro_id: row.motivo_principal for row in next_four}
    assert reasons == {0: "valor", 1: "momento", 2: "causa", 3: "pagamento"}


def rank_claims_by_anomaly(spark, claim_values):
    """Score (cause, amount, date) claims on one policy and return them by descending anomaly score."""
    coverage = {
        "data_inicio": "2023-01-01",
        "data_fim": "2024-01-01",
        "importancia_segurada": 1_000,
    }
    values_with_ids = ((key, *claim) for key, claim in enumerate(claim_values))
    claims = make_rows(
        "sinistro_id causa valor_reclamado data_ocorrencia",
        *values_with_ids,
        apolice_id=1,
    )
    scores_df = anomalies.claim_anomaly_scores(
        make_dataframe(spark, CUSTOMERS),
        make_dataframe(spark, POLICIES, [{"apolice_id": 1, "ramo": "Auto"} | coverage]),
        make_dataframe(spark, CLAIMS, claims),
        make_dataframe(spark, PAYMENTS),
    )
    return scores_df.orderBy("score_anomalia", ascending=False).collect()


def test_anomaly_score_does_not_saturate_far_above_sum_insured(spark):
    amounts = [25_000, 1_000_000, *[100] * 50]
    first, second, *_ = rank_claims_by_anomaly(
        spark, [("Colisão", a, "2023-06-01") for a in amounts]
    )
    assert (first.sinistro_id, second.sinistro_id) == (1, 0)
    assert first.score_anomalia > second.score_anomalia


def test_rare_combination_of_common_feature_values_ranks_highest(spark):
    early_date = "2023-01-05"
    later_date = "2023-06-01"
    inliers = [("Colisão", 100, early_date), ("Incêndio", 100, later_date)] * 100
    first, second, *_ = rank_claims_by_anomaly(
        spark, [("Incêndio", 100, early_date), *inliers]
    )
    assert (first.sinistro_id, first.motivo_principal) == (0, "combinacao")
    assert first.score_anomalia > 3 * second.score_anomalia


def test_clustering_raises_if_it_does_not_converge(spark, odd_book, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        queries.customer_clusters(spark, odd_book)


def test_every_claim_gets_one_finite_score_on_dirty_data(spark, odd_book):
    scores = collect_tuples(
        queries.claim_anomaly_scores(spark, odd_book), "sinistro_id", "score_anomalia"
    )
    _, claim_ids = run_sql(odd_book, "SELECT DISTINCT sinistro_id FROM sinistros")
    assert_same_rows([row[:1] for row in scores], claim_ids)
    assert all(0 <= score < 50 for _, score in scores)
