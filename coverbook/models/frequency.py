"""Claim frequency models: rating factor relativities and monthly forecasts."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.functions import matrices
from coverbook.functions.arithmetic import zero_if_null, total
from coverbook.functions.dates import month_number
from coverbook.functions.predicates import known
from coverbook.plans import links
from coverbook.sources.scratch import checkpoint

RATING_FACTORS = {
    "ramo": schema.LINES,
    "estado": schema.STATES,
    "score_risco": tuple(range(schema.LOWEST_SCORE, schema.HIGHEST_SCORE + 1)),
}
MAX_NEWTON_STEPS = 2_000
# Factors can offset each other without changing the fit, so the singular Hessian needs damping.
DAMPING = 1e-14

HISTORY_YEARS = 5
MIN_MONTHS_WITH_CLAIMS = 24


def _build_rating_cells(
    customers: DataFrame, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    def has_valid_level(name: str) -> Column:
        return F.col(name).isin(*RATING_FACTORS[name])

    return (
        links.deduplicate_policies(
            policies.filter(has_valid_level("ramo")), "cliente_id", "ramo"
        )
        .join(links.claim_totals(claims), "apolice_id", "left")
        .groupBy("cliente_id", "ramo")
        .agg(F.count("*").alias("policies"), F.sum("qtd_sinistros").alias("claims"))
        .join(
            customers.filter(
                has_valid_level("estado") & has_valid_level("score_risco")
            ),
            "cliente_id",
        )
        .groupBy(*RATING_FACTORS)
        .agg(
            F.sum("policies").alias("total_apolices"),
            total("claims").alias("qtd_sinistros"),
        )
    )


def fit_poisson_factors(
    design: np.ndarray, policy_counts: np.ndarray, claim_counts: np.ndarray
) -> np.ndarray:
    """Fit one factor per ``design`` column so its expected and observed claim totals match.

    These are the likelihood equations of a Poisson model. Newton's method solves them even for
    sparse tables, where iterative proportional fitting would converge very slowly.
    """
    observed = design.T @ claim_counts
    has_no_claims = observed == 0
    exposure = np.where(design[:, has_no_claims].any(axis=1), 0.0, policy_counts)
    log_factors = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        expected = exposure * np.exp(design @ log_factors)
        if np.allclose(design.T @ expected, observed, rtol=1e-9, atol=1e-7):
            return np.where(has_no_claims, 0.0, np.exp(log_factors))
        hessian = design.T @ (design * expected[:, None])
        hessian += np.diag(DAMPING * (np.diag(hessian) + 1))
        step = np.linalg.solve(hessian, design.T @ (claim_counts - expected))
        log_factors += step / max(np.abs(design @ step).max(), 1.0)
    raise ArithmeticError("The rating factors did not converge.")


def claim_frequency_relativities(
    customers: DataFrame, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Model claims per policy as the product of line, state and risk score relativities.

    One-way averages double-count correlated effects, such as a line concentrated in one state. A
    joint fit separates them and needs only the totals for at most 400 rating cells.
    """
    cells = checkpoint(_build_rating_cells(customers, policies, claims))
    levels = [
        (name, value) for name, values in RATING_FACTORS.items() for value in values
    ]
    totals = cells.collect()
    design = np.array(
        [[cell[name] == value for name, value in levels] for cell in totals], float
    )
    factors = fit_poisson_factors(
        design.reshape(len(totals), len(levels)),
        np.array([cell.total_apolices for cell in totals], float),
        np.array([cell.qtd_sinistros for cell in totals], float),
    )
    factor_by_level = dict(zip(levels, factors.tolist()))
    frequency = F.lit(1.0)
    for name, values in RATING_FACTORS.items():
        relativities = F.lit([factor_by_level[name, value] for value in values])
        level_index = F.array_position(F.lit(list(values)), F.col(name))
        frequency *= F.element_at(relativities, level_index.cast("int"))
    return cells.withColumns(
        {
            "frequencia_ajustada": frequency,
            "sinistros_esperados": frequency * F.col("total_apolices"),
        }
    )


def _build_seasonal_design_matrix(months: np.ndarray) -> np.ndarray:
    angle = 2 * np.pi * months / 12
    return np.column_stack([np.ones(len(months)), months, np.sin(angle), np.cos(angle)])


def monthly_claims_forecast(
    policies: DataFrame, claims: DataFrame, year: int
) -> DataFrame:
    """Forecast monthly claim counts per line of business for ``year`` from the prior five years.

    Fits a linear trend plus annual seasonality by least squares. All lines share the same design
    matrix, so a single pseudoinverse is applied to each line's monthly counts.
    """
    num_months = 12 * HISTORY_YEARS
    history_design = _build_seasonal_design_matrix(np.arange(num_months))
    forecast_design = _build_seasonal_design_matrix(
        np.arange(num_months, num_months + 12)
    )

    start_date = date(year - HISTORY_YEARS, 1, 1)
    loss_date = F.col("data_ocorrencia")
    historical_claims = claims.filter(
        loss_date.between(start_date, date(year - 1, 12, 31))
    ).select(
        "sinistro_id",
        "apolice_id",
        (month_number(loss_date) - start_date.year * 12).alias("month"),
    )
    counts_by_month = F.map_from_entries(F.collect_list(F.struct("month", "count")))
    counts = F.transform(
        F.sequence(F.lit(0), F.lit(num_months - 1)),
        lambda month: zero_if_null(F.try_element_at("by_month", month)),
    )
    residuals = F.zip_with(
        "counts",
        matrices.matrix_vector_product(history_design, F.col("curve")),
        lambda count, fitted: count - fitted,
    )
    return (
        links.join_policies(
            historical_claims,
            links.deduplicate_policies(policies.filter(known("ramo")), "ramo"),
        )
        .groupBy("ramo", "month")
        .count()
        .groupBy("ramo")
        .agg(counts_by_month.alias("by_month"))
        .filter(F.size("by_month") >= MIN_MONTHS_WITH_CLAIMS)
        .withColumn("counts", counts)
        .withColumn(
            "curve",
            matrices.matrix_vector_product(
                np.linalg.pinv(history_design), F.col("counts")
            ),
        )
        .withColumn(
            "erro_ajuste", F.sqrt(matrices.dot(residuals, residuals) / num_months)
        )
        .select(
            "*",
            F.posexplode(
                matrices.matrix_vector_product(forecast_design, F.col("curve"))
            ).alias("ahead", "value"),
        )
        .select(
            "ramo",
            F.add_months(F.lit(date(year, 1, 1)), F.col("ahead")).alias("mes"),
            F.greatest("value", F.lit(0.0)).alias("qtd_prevista"),
            "erro_ajuste",
        )
    )
