from datetime import date, timedelta

from pyspark.sql import functions as F

from coverbook.plans.billing import arrears, lapse, ledger
from coverbook.schema import CLAIMS, PAYMENTS, POLICIES
from tests.support import column, make_dataframe, make_rows, collect_tuples

AS_OF = date(2024, 2, 1)


def make_active_policies(spark, *ids_and_premiums):
    common_fields = {"ramo": "Auto", "status": "Ativa", "data_fim": "2020-01-01"}
    return make_dataframe(
        spark,
        POLICIES,
        make_rows("apolice_id premio_anual", *ids_and_premiums, **common_fields),
    )


def instalments(spark, *payment_values):
    rows = [
        (payment_id, policy_id, AS_OF - timedelta(age_days), status)
        for payment_id, (policy_id, age_days, status) in enumerate(payment_values)
    ]
    columns = "pagamento_id apolice_id data_vencimento status"
    return make_dataframe(spark, PAYMENTS, make_rows(columns, *rows, valor=10))


def test_lapse_risk_bands_start_after_60_90_and_180_days(spark):
    ages = [60, 61, 90, 91, 180, 181]
    policies_df = make_active_policies(spark, *((age, 1) for age in ages))
    payments_df = instalments(spark, *((age, age, "Pago") for age in ages))
    expected = [
        (181, "Crítico"),
        (180, "Alto"),
        (91, "Alto"),
        (90, "Moderado"),
        (61, "Moderado"),
    ]
    for report in (lapse.lapse_risk, lapse.lapse_risk_top):
        at_risk_df = report(policies_df, payments_df, AS_OF)
        assert (
            collect_tuples(at_risk_df, "dias_sem_pagamento", "risco_lapso") == expected
        )


def test_aging_uses_latest_due_date_and_unbilled_policies_are_not_flagged(spark):
    policies_df = make_active_policies(spark, (1, 1), (2, 1), (3, 1))
    payments_df = instalments(
        spark,
        (1, 400, "Pago"),
        (1, 10, "Inadimplente"),
        (2, 400, "Pago"),
        (2, -5, "Pago"),
    )
    assert lapse.lapse_risk(policies_df, payments_df, AS_OF).isEmpty()
    aging_df = lapse.active_policy_aging(policies_df, payments_df, AS_OF)
    assert dict(collect_tuples(aging_df, "apolice_id", "dias_sem_pagamento")) == {
        1: 10,
        2: -5,
        3: None,
    }
    unpaid_df = arrears.unpaid_active_policies(policies_df, payments_df, AS_OF)
    assert dict(collect_tuples(unpaid_df, "apolice_id", "valor_em_aberto")) == {
        1: 10,
        2: 0,
    }


def test_running_premium_accumulates_per_row_for_ties_and_duplicates(spark):
    policies_df = make_active_policies(spark, *[(2, 20)] * 40, (1, 10), (0, None))
    payments_df = instalments(
        spark, *((policy_id, 100, "Pago") for policy_id in range(3))
    )
    running_totals = column(
        lapse.lapse_risk(policies_df, payments_df, AS_OF), "receita_em_risco_acumulada"
    )
    assert running_totals == [None, *range(10, 811, 20)]


def test_as_of_date_defaults_to_current_date(spark):
    policies_df = make_active_policies(spark, (1, 1))
    payments_df = instalments(spark, (1, 0, "Pago"))
    aging_df = lapse.active_policy_aging(policies_df, payments_df)
    ((days, today),) = collect_tuples(aging_df, "dias_sem_pagamento", F.current_date())
    assert days == (today - AS_OF).days


def test_default_streak_spans_date_gaps_but_breaks_on_null_status(spark):
    statuses = ["Inadimplente"] * 3 + [None] + ["Inadimplente"] * 90
    payments_df = instalments(
        spark, *((1, 9_000 - i * i, s) for i, s in enumerate(statuses))
    )
    streaks_df = arrears.default_streaks(payments_df)
    actual = collect_tuples(
        streaks_df, "primeiro_pagamento_id", "qtd_pagamentos", "em_curso"
    )
    assert sorted(actual) == [(0, 3, False), (4, 90, True)]


def test_payment_standing_includes_instalments_due_on_loss_date(spark):
    payments_df = instalments(
        spark, (1, 0, "Inadimplente"), (1, 0, None), (1, -1, "Inadimplente")
    )
    loss_dates = [AS_OF - timedelta(1), AS_OF, None]
    claims = make_rows(
        "sinistro_id data_ocorrencia", *enumerate(loss_dates), apolice_id=1
    )
    standing_df = ledger.claims_payment_standing(
        make_dataframe(spark, CLAIMS, claims), payments_df
    )
    actual = collect_tuples(
        standing_df,
        "sinistro_id",
        "pagamento_id",
        "status_pagamento",
        "valor_inadimplente",
    )
    assert sorted(actual) == [(0, None, None, 0), (1, 1, None, 10), (2, None, None, 0)]
