"""Query edge-case tests using small datasets and hand-calculated expected results."""

from datetime import date

import pytest

from coverbook.catalog import discover_queries
from tests.support import assert_same_rows, make_rows, collect_tuples, write_book

AUTO_POLICY = {"apolice_id": 1, "cliente_id": 1, "ramo": "Auto"}
CLAIM_COLUMNS = "sinistro_id data_ocorrencia valor_pago"
PAYMENT_COLUMNS = "pagamento_id data_vencimento valor"
PAID_DEFAULTS = {"apolice_id": 1, "status": "Pago"}


@pytest.fixture
def result(spark, tmp_path):
    return lambda name, **tables: collect_tuples(
        discover_queries()[name](spark, write_book(tmp_path, **tables))
    )


def test_billing_gaps_must_exceed_one_percent_and_exclude_end_date(result):
    terms = {"data_inicio": "2022-01-01", "data_fim": "2023-01-01", "premio_anual": 100}
    payments = [
        (1, "2022-01-01", 99, 1),
        (2, "2022-12-31", 98.5, 2),
        (3, "2023-01-01", 100, 3),
    ]
    gaps = result(
        "premium_billing_gaps",
        apolices=make_rows(
            "apolice_id", (1,), (2,), (3,), ramo="Auto", status="Vencida", **terms
        ),
        pagamentos=make_rows(f"{PAYMENT_COLUMNS} apolice_id", *payments, payments[1]),
    )
    assert_same_rows(
        gaps, [(2, "Auto", 100.0, 1, 98.5, -1.5), (3, "Auto", 100.0, 0, 0.0, -100.0)]
    )


def test_loss_concentration_flags_customers_until_share_reaches_80_percent(result):
    paid_claims = [
        (1, 1, 80),
        (1, 1, 80),
        (2, 3, 10),
        (3, 2, 10),
        (4, 4, 0),
        (5, 5, 500),
    ]
    loss_shares = result(
        "loss_concentration",
        apolices=make_rows(
            "apolice_id cliente_id", (1, 1), (2, 2), (3, 3), (4, 4), (5, None)
        ),
        sinistros=make_rows(
            "sinistro_id apolice_id valor_pago", *paid_claims, status="Pago"
        ),
    )
    assert_same_rows(
        loss_shares,
        [
            (1, 80.0, 1, 80.0, 80.0, True),
            (2, 10.0, 2, 90.0, 90.0, False),
            (3, 10.0, 3, 100.0, 100.0, False),
        ],
    )


def test_trailing_loss_ratio_uses_calendar_months_and_includes_refunds(result):
    monthly_ratios = result(
        "collected_loss_ratio_monthly",
        apolices=[AUTO_POLICY],
        pagamentos=make_rows(
            PAYMENT_COLUMNS,
            (1, "2022-01-31", 120),
            (2, "2022-01-01", -20),
            **PAID_DEFAULTS,
        ),
        sinistros=make_rows(
            CLAIM_COLUMNS,
            (1, "2022-12-31", 50),
            (2, "2023-01-01", None),
            **PAID_DEFAULTS,
        ),
    )
    assert_same_rows(
        monthly_ratios,
        [
            ("Auto", date(2022, 1, 1), 100.0, 0.0, 100.0, 0.0, 0.0, 0.0),
            ("Auto", date(2022, 12, 1), 0.0, 50.0, 100.0, 50.0, None, 50.0),
            ("Auto", date(2023, 1, 1), 0.0, 0.0, 0.0, 50.0, None, None),
        ],
    )


def test_risk_backtest_keeps_customers_without_policies_and_drops_orphans(result):
    policies = [(1, 1, "Ativa", 200), (2, 1, "Cancelada", 900), (3, 9, "Ativa", 5)]
    scores = result(
        "risk_score_backtest",
        clientes=make_rows("cliente_id score_risco", (1, -1), (2, None)),
        apolices=make_rows("apolice_id cliente_id status premio_anual", *policies),
        sinistros=make_rows(
            "sinistro_id apolice_id status valor_pago",
            *[
                (1, 2, "Pago", 50),
                (2, 1, "Negado", 7),
                (3, 1, "PAGO", 7),
                (4, 3, "Pago", 1),
            ],
        ),
        pagamentos=make_rows(
            "pagamento_id status", (1, "Inadimplente"), (2, None), apolice_id=1
        ),
    )
    assert_same_rows(
        scores, [(-1, 1, 2, 3, 1.5, 25.0, 50.0), (None, 1, 0, 0, None, None, None)]
    )


def test_first_quartile_gets_remainder_and_60_days_overdue_is_not_at_risk(result):
    policies = [(key, key, 10 * key) for key in range(1, 6)]
    matrix = result(
        "risk_value_matrix",
        clientes=make_rows(
            "cliente_id score_risco", (1, 9), (2, 9), (3, 9), (4, 1), (5, None), (6, 10)
        ),
        apolices=make_rows(
            "apolice_id cliente_id premio_anual", *policies, status="Ativa"
        ),
        sinistros=make_rows(CLAIM_COLUMNS, (1, None, 7), **PAID_DEFAULTS),
        pagamentos=make_rows(
            f"{PAYMENT_COLUMNS} apolice_id",
            (1, "2023-12-03", 1, 1),
            (2, "2023-12-02", 1, 2),
        ),
    )
    assert_same_rows(
        matrix,
        [
            (1, 4, 1, 10.0, 7.0, 0.0),
            (1, 3, 1, 20.0, 0.0, 20.0),
            (2, 2, 1, 30.0, 0.0, 0.0),
            (3, 1, 1, 40.0, 0.0, 0.0),
            (4, 1, 1, 50.0, 0.0, 0.0),
        ],
    )


def test_claims_trend_fills_missing_months_and_resets_ytd_total(result):
    claims = make_rows(
        CLAIM_COLUMNS,
        (1, "2022-12-31", 10),
        (2, "2022-12-01", None),
        (3, "2023-02-01", 4),
        **PAID_DEFAULTS,
    )
    assert_same_rows(
        result("claims_trend_by_line_state", apolices=[AUTO_POLICY], sinistros=claims),
        [
            ("Auto", None, date(2022, 12, 1), 2, 10.0, 2.0, None, None, 10.0),
            ("Auto", None, date(2023, 1, 1), 0, 0.0, 1.0, -2, None, 0.0),
            ("Auto", None, date(2023, 2, 1), 1, 4.0, 1.0, 1, None, 4.0),
        ],
    )


def test_spike_requires_five_claims_and_more_than_four_times_the_mean(result):
    claim_dates = ["2023-01-01"] * 35 + ["2023-01-29"] * 5 + ["2023-01-30"] * 4
    spikes = result(
        "claim_spike_days",
        clientes=[{"cliente_id": 1, "estado": "SP"}],
        apolices=[AUTO_POLICY],
        sinistros=make_rows(
            "sinistro_id data_ocorrencia", *enumerate(claim_dates), apolice_id=1
        ),
    )
    assert_same_rows(
        spikes,
        [
            ("SP", date(2023, 1, 1), 35, 0.0, 0.0, True),
            ("SP", date(2023, 1, 29), 5, 0.0, 1.25, False),
            ("SP", date(2023, 1, 30), 4, 0.0, 5 / 28, False),
        ],
    )


def test_percentiles_use_nearest_rank_without_interpolation(result):
    resolved_claims = [
        (1, "Pago", -5, 1),
        (2, "Pago", 20, None),
        (3, "Pago", None, 2),
        (4, "Negado", 99, 30),
    ]
    claims = make_rows(
        "sinistro_id status valor_pago dias_resolucao",
        *resolved_claims,
        (5, "Em recurso", 1, 1),
        apolice_id=1,
    )
    severity = result(
        "claim_severity_by_cause", apolices=[AUTO_POLICY], sinistros=claims
    )
    assert severity == [("Auto", None, 4, 25.0, -5.0, 20.0, 20.0, 2, 30)]


def test_audit_sample_size_rounds_up_per_stratum(result):
    claims = make_rows("sinistro_id", *((key,) for key in range(51)), **PAID_DEFAULTS)
    claims += [{"sinistro_id": 99}] * 2
    assert_same_rows(
        result("claims_audit_sample", apolices=[AUTO_POLICY], sinistros=claims),
        [
            (1, "Auto", "Pago", None, 51, 25.5),
            (45, "Auto", "Pago", None, 51, 25.5),
            (99, None, None, None, 1, 1.0),
        ],
    )


def test_roll_rates_treat_statuses_without_exits_as_absorbing_and_skip_invalid_ones(
    result,
):
    statuses = enumerate(["Pago", "PAGO", "Pago", "Inadimplente"])
    payments = make_rows(
        "pagamento_id status", *statuses, apolice_id=1, data_vencimento="2023-01-01"
    )
    rates = result(
        "payment_status_roll_rates", apolices=[AUTO_POLICY], pagamentos=payments
    )
    assert len(rates) == 9
    assert_same_rows(
        [rate[1:] for rate in rates if rate[-1]],
        [
            ("Pago", "Pago", 1, 0.5, 1 / 4096),
            ("Pago", "Inadimplente", 1, 0.5, 4095 / 4096),
            ("Atrasado", "Atrasado", 0, 1.0, 1.0),
            ("Inadimplente", "Inadimplente", 0, 1.0, 1.0),
        ],
    )


def test_cohort_includes_inactive_customers_and_starts_at_signup_quarter(result):
    payments = [
        (1, "2023-06-30", 99),
        (2, "2023-07-01", 10),
        (3, "2024-01-31", 30),
        (4, "2024-02-01", 99),
    ]
    cohorts = result(
        "customer_cohort_value",
        clientes=make_rows(
            "cliente_id data_cadastro", (1, "2023-09-30"), (2, "2023-07-01"), (3, None)
        ),
        apolices=[AUTO_POLICY],
        pagamentos=make_rows(PAYMENT_COLUMNS, *payments, **PAID_DEFAULTS),
    )
    third_quarter = date(2023, 7, 1)
    assert_same_rows(
        cohorts,
        [
            (None, third_quarter, 0, 2, 1, 10.0, 5.0),
            (None, third_quarter, 2, 2, 1, 30.0, 20.0),
        ],
    )


def test_key_integrity_audit_counts_distinct_ids(result):
    audit = result(
        "key_integrity_audit",
        clientes=make_rows("cliente_id", (1,), (2,)),
        apolices=make_rows("apolice_id cliente_id", (1, 1), (2, 9), (2, 9), (3, None)),
        sinistros=make_rows("sinistro_id apolice_id", (1, 1), (2, 8), (2, 8), (2, 8)),
        pagamentos=make_rows("pagamento_id apolice_id", (1, 3), (2, None)),
    )
    assert_same_rows(
        audit,
        [
            ("clientes", 2, 2, 0, 0, 0, 1),
            ("apolices", 4, 3, 1, 1, 1, 1),
            ("sinistros", 4, 2, 1, 0, 1, 0),
            ("pagamentos", 2, 2, 0, 1, 0, 0),
        ],
    )


def test_schema_inference_widens_type_on_single_mismatch_and_ignores_malformed_lines(
    result,
):
    # Synthetic CSV file with deliberately malformed lines.
    csv_lines = [
        'a,"b",c,d,e',
        '1,"1",2020-02-29,2020-02-29,',
        "-2,1.5,,2021-02-29,",
        "x,x",
        '"x,x,x,x,x',
    ]
    rows = make_rows(
        "numero texto",
        *enumerate(csv_lines, 5),
        linha_id=0,
        tabela="t",
        arquivo="f.csv",
    )
    assert sorted(
        column[1:] for column in result("csv_schema_inference", linhas_csv=rows)
    ) == [
        (1, "a", "bigint", 2),
        (2, "b", "double", 2),
        (3, "c", "date", 1),
        (4, "d", "string", 2),
        (5, "e", "string", 0),
    ]


def test_loss_ratio_bridge_reports_transferred_premium_and_claims_in_both_lines(result):
    policy_columns = "apolice_id ramo premio_anual"
    change_metadata = {"alterado_em": "2024-03-01", "movimento_id": 1}
    bridge = result(
        "loss_ratio_bridge",
        apolices=make_rows(
            policy_columns, (1, "Auto", 100), (2, "Auto", 100), status="Ativa"
        ),
        apolices_movimentos=make_rows(
            policy_columns,
            (1, None, 100),
            status="Ativa",
            operacao="U",
            **change_metadata,
        ),
        sinistros=make_rows(CLAIM_COLUMNS, (1, None, 40), **PAID_DEFAULTS),
        sinistros_movimentos=make_rows(
            CLAIM_COLUMNS, (2, None, 10), apolice_id=2, status="Pago", **change_metadata
        ),
    )
    assert_same_rows(
        bridge,
        [
            ("Auto", "premio", "igual", 1, 100.0, 100.0, 0.0),
            ("Auto", "premio", "transferencia", 1, 100.0, 0.0, 20.0),
            ("Auto", "sinistro", "transferencia", 1, 40.0, 0.0, -40.0),
            ("Auto", "sinistro", "entrada", 1, 0.0, 10.0, 10.0),
            (None, "premio", "transferencia", 1, 0.0, 100.0, None),
            (None, "sinistro", "transferencia", 1, 0.0, 40.0, None),
        ],
    )


def test_credibility_requires_multiple_customers_and_counts_only_covered_claims(result):
    terms = {"data_inicio": "2022-01-01", "data_fim": "2023-01-01", "status": "Vencida"}
    claims = enumerate(["2022-01-01"] * 4 + ["2023-01-01"])
    ratings = result(
        "customer_experience_rating",
        apolices=make_rows(
            "apolice_id cliente_id ramo",
            (1, 1, "Auto"),
            (2, 2, "Auto"),
            (3, 1, None),
            **terms,
        ),
        sinistros=make_rows("sinistro_id data_ocorrencia", *claims, apolice_id=1),
    )
    assert_same_rows(
        ratings,
        [
            (1, "Auto", 1.0, 4, 0.75, 3.5, 1.75),
            (2, "Auto", 1.0, 0, 0.75, 0.5, 0.25),
            (1, None, 1.0, 0, 0.0, 0.0, 1.0),
        ],
    )
