import numpy as np

from coverbook.models import fraud, queries
from coverbook.schema import INQUIRIES
from tests.support import assert_same_rows, make_dataframe, make_rows, collect_tuples


def test_backtest_counts_claim_with_multiple_inquiries_once(spark):
    scores_df = spark.createDataFrame(
        [(1, 100.0), (2, 90.0), (3, 90.0), (4, 0.1)],
        "sinistro_id long, percentil double",
    )
    outcomes = [
        (1, "Inconclusiva"),
        (1, "Fraude"),
        (1, "Fraude"),
        (2, None),
        (9, "Fraude"),
    ]
    inquiries_df = make_dataframe(
        spark, INQUIRIES, make_rows("sinistro_id resultado", *outcomes)
    )
    assert_same_rows(
        collect_tuples(fraud.anomaly_score_backtest(scores_df, inquiries_df)),
        [
            (1, 1, 1, 1, 100.0, 4.0, 100.0),
            (2, 2, 1, 0, 0.0, 0.0, 100.0),
            (10, 1, 0, 0, 0.0, 0.0, 100.0),
        ],
    )


def test_top_anomaly_decile_has_high_fraud_lift(spark, sample_book):
    lift_by_decile = dict(
        collect_tuples(
            queries.anomaly_score_backtest(spark, sample_book), "decil", "ganho"
        )
    )
    assert lift_by_decile[1] > 1.5 > 1 > lift_by_decile[10]


def test_fraud_model_exceeds_minimum_auc_on_held_out_claims(spark, sample_book):
    predictions = collect_tuples(
        queries.claim_fraud_model(spark, sample_book), "fraude", "probabilidade"
    )
    fraud_probs, non_fraud_probs = (
        np.array([p for is_fraud, p in predictions if is_fraud is label])
        for label in (True, False)
    )
    assert np.mean(fraud_probs[:, None] > non_fraud_probs) > 0.7
