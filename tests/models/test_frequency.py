from datetime import date

import numpy as np
import pandas as pd
import pytest

from coverbook.models import frequency, queries
from coverbook.schema import CLAIMS, CUSTOMERS, POLICIES
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_rows,
    run_sql,
    collect_tuples,
)

RATING_CELLS_SQL = """
    SELECT ramo, estado, score_risco, count(DISTINCT apolice_id), count(DISTINCT sinistro_id)
    FROM apolices JOIN clientes USING (cliente_id) LEFT JOIN sinistros USING (apolice_id)
    WHERE ramo IN ('Auto', 'Vida', 'Residencial', 'Saúde', 'Empresarial')
        AND estado IN ('SP', 'RJ', 'MG', 'RS', 'PR', 'BA', 'PE', 'CE')
        AND score_risco BETWEEN 1 AND 10
    GROUP BY ALL
"""


def assert_balanced_product(fitted_df):
    cells = fitted_df.toArrow().to_pandas()
    for factor in frequency.RATING_FACTORS:
        totals = cells.groupby(factor)[["qtd_sinistros", "sinistros_esperados"]].sum()
        assert np.allclose(
            totals.sinistros_esperados, totals.qtd_sinistros, rtol=0, atol=1e-4
        )
        assert (totals.sinistros_esperados[totals.qtd_sinistros == 0] == 0).all()
    assert np.allclose(
        cells.sinistros_esperados, cells.frequencia_ajustada * cells.total_apolices
    )

    positive_cells = cells[cells.frequencia_ajustada > 0]
    design = pd.get_dummies(
        positive_cells[list(frequency.RATING_FACTORS)].astype(str)
    ).to_numpy(float)
    log_frequencies = np.log(positive_cells.frequencia_ajustada)
    assert np.allclose(
        design @ np.linalg.lstsq(design, log_frequencies)[0], log_frequencies
    )


def test_relativities_are_multiplicative_and_match_marginal_totals(spark, any_book):
    fitted_df = queries.claim_frequency_relativities(spark, any_book)
    assert_same_rows(
        [row[:5] for row in collect_tuples(fitted_df)],
        run_sql(any_book, RATING_CELLS_SQL)[1],
    )
    assert_balanced_product(fitted_df)


def test_relativities_match_marginal_totals_when_a_cell_tends_to_zero(spark):
    customers = make_rows(
        "cliente_id estado score_risco", (1, "SP", 1), (2, "RJ", 1), (3, "RJ", 9)
    )
    policies = [(1, 1, "Auto"), (2, 2, "Auto"), (3, 2, "Vida"), (4, 3, "Vida")]
    claims = make_rows("sinistro_id apolice_id", *enumerate([1] * 900 + [3]))
    assert_balanced_product(
        frequency.claim_frequency_relativities(
            make_dataframe(spark, CUSTOMERS, customers),
            make_dataframe(
                spark, POLICIES, make_rows("apolice_id cliente_id ramo", *policies)
            ),
            make_dataframe(spark, CLAIMS, claims),
        )
    )


def test_poisson_factors_match_marginal_totals_in_sparse_tables_with_extreme_counts():
    for rng in map(np.random.default_rng, range(200)):
        levels = rng.integers([0, 5, 13], [5, 13, 23], size=(25, 3))
        design = np.eye(23)[levels].sum(axis=1)
        policy_counts, claim_counts = np.ceil(10 ** rng.uniform(0, 10, size=(2, 25)))
        claim_counts *= rng.random(25) < 0.6
        fitted = policy_counts * frequency.fit_poisson_factors(
            design, policy_counts, claim_counts
        )[levels].prod(1)
        assert design.T @ fitted == pytest.approx(
            design.T @ claim_counts, rel=1e-6, abs=1e-4
        )


LOSS_MONTHS_SQL = """
    SELECT ramo, list(date_diff('month', DATE '2019-01-01', data_ocorrencia)) AS months
    FROM (SELECT DISTINCT * FROM sinistros WHERE year(data_ocorrencia) BETWEEN 2019 AND 2023)
    JOIN (SELECT DISTINCT apolice_id, ramo FROM apolices WHERE ramo IS NOT NULL) USING (apolice_id)
    GROUP BY ramo
    HAVING list_unique(months) >= 24
"""


def test_forecast_matches_least_squares_fit(spark, any_book):
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.monthly_claims_forecast(spark, any_book))
    }
    _, months_by_line = run_sql(any_book, LOSS_MONTHS_SQL)
    assert months_by_line and len(actual) == 12 * len(months_by_line)
    design = np.array(
        [[1, t, np.sin(np.pi * t / 6), np.cos(np.pi * t / 6)] for t in range(72)]
    )
    for line, months in months_by_line:
        counts = np.bincount(months, minlength=60)
        coefficients, (squared_error,), *_ = np.linalg.lstsq(design[:60], counts)
        for month, forecast in enumerate(design[60:] @ coefficients, 1):
            expected = (max(forecast, 0), np.sqrt(squared_error / 60))
            assert actual[line, date(2024, month, 1)] == pytest.approx(
                expected, rel=1e-9
            )
