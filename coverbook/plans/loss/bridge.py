"""Attribution of each line's loss ratio change since the extract. Duplicate rows are counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import zero_if_null, percentage, ratio
from coverbook.functions.predicates import is_active, is_delete, is_paid
from coverbook.operators.skew import salted_join
from coverbook.sources.scratch import staged

PREMIUM, CLAIMS = "premio", "sinistro"

_IMAGE_COLUMNS = ("before", "after")


def _before_after_images(
    extract: DataFrame, changes: DataFrame, image: Column
) -> DataFrame:
    """Return each id's row ``image`` ``before`` and ``after`` the changes, or null if absent."""
    versions = extract.unionByName(changes, allowMissingColumns=True)
    # Extract rows have null sort keys and nulls sort first, so any change supersedes them.
    return versions.groupBy(extract.columns[0]).agg(
        F.max(F.when(F.isnull("movimento_id"), image)).alias("before"),
        F.max_by(image, F.struct("alterado_em", "movimento_id")).alias("after"),
    )


def _premium_movements(policy_images: DataFrame) -> DataFrame:
    def get_active_premium(image_column: str) -> Column:
        entry = F.struct(f"{image_column}.ramo", f"{image_column}.amount")
        return F.when(F.col(f"{image_column}.active"), entry).alias(image_column)

    amount_changed = F.col("before.amount") != F.col("after.amount")
    return policy_images.select(
        *map(get_active_premium, _IMAGE_COLUMNS),
        amount_changed.alias("adjusted"),
        F.lit(1).alias("itens"),
    )


def _claim_movements(
    claims: DataFrame, changes: DataFrame, policy_images: DataFrame
) -> DataFrame:
    """Pre-aggregate claim movements by old policy, new policy and adjustment, then join policies."""
    paid_image = F.when(
        is_paid(), F.struct("apolice_id", zero_if_null("valor_pago").alias("amount"))
    )
    movements = staged(
        _before_after_images(claims, changes, paid_image)
        .groupBy(
            *(
                F.col(f"{image_column}.apolice_id").alias(f"policy_{image_column}")
                for image_column in _IMAGE_COLUMNS
            ),
            (F.col("before.amount") != F.col("after.amount")).alias("adjusted"),
        )
        .agg(
            F.count("*").alias("itens"),
            *(
                F.sum(f"{image_column}.amount").alias(f"amount_{image_column}")
                for image_column in _IMAGE_COLUMNS
            ),
        )
    )
    for image_column in _IMAGE_COLUMNS:
        policy_lookup = policy_images.select(
            F.col("apolice_id").alias(f"policy_{image_column}"), image_column
        )
        entry = F.struct(
            f"{image_column}.ramo", F.col(f"amount_{image_column}").alias("amount")
        )
        joined = salted_join(movements, policy_lookup, f"policy_{image_column}", "left")
        movements = staged(
            joined.withColumn(image_column, F.when(F.isnotnull(image_column), entry))
        )
    return movements.select(*_IMAGE_COLUMNS, "adjusted", "itens")


def _aggregate_by_reason(movements: DataFrame, measure: str) -> DataFrame:
    before, after = map(F.col, _IMAGE_COLUMNS)
    reason = (
        F.when(before.isNull(), "entrada")
        .when(after.isNull(), "saida")
        .when(~before["ramo"].eqNullSafe(after["ramo"]), "transferencia")
        .when(F.col("adjusted"), "ajuste")
        .otherwise("igual")
    )

    def sum_line_amount(image: Column) -> Column:
        return zero_if_null(
            F.sum(F.when(image["ramo"].eqNullSafe(F.col("ramo")), image["amount"]))
        )

    affected_lines = F.array_distinct(F.array_compact(F.array(before, after))["ramo"])
    return (
        movements.withColumn("ramo", F.explode(affected_lines))
        .groupBy("ramo", F.lit(measure).alias("medida"), reason.alias("motivo"))
        .agg(
            F.sum("itens").alias("itens"),
            sum_line_amount(before).alias("valor_antes"),
            sum_line_amount(after).alias("valor_depois"),
        )
    )


def loss_ratio_bridge(
    policies: DataFrame,
    claims: DataFrame,
    policy_changes: DataFrame,
    claim_changes: DataFrame,
) -> DataFrame:
    """Break down active premium and paid claims per line by change reason.

    Each policy or claim is classified as added, removed, transferred (counted in both lines),
    adjusted or unchanged. ``efeito_pp`` is the group's effect on the loss ratio in percentage
    points; a line's effects sum to its total change. It is null if the line has no premium either
    before or after the changes.
    """
    policy_image = F.struct(
        "ramo",
        is_active().alias("active"),
        zero_if_null("premio_anual").alias("amount"),
    )
    non_deleted_image = F.when(~is_delete().eqNullSafe(True), policy_image)
    policy_images = staged(
        _before_after_images(policies, policy_changes, non_deleted_image)
    )
    movement_totals = _aggregate_by_reason(
        _premium_movements(policy_images), PREMIUM
    ).unionByName(
        _aggregate_by_reason(
            _claim_movements(claims, claim_changes, policy_images), CLAIMS
        )
    )

    def sum_over_line(measure: str, column: str) -> Column:
        amount = F.when(F.col("medida") == measure, F.col(column))
        return zero_if_null(F.sum(amount).over(Window.partitionBy("ramo")))

    old_ratio = ratio(
        sum_over_line(CLAIMS, "valor_antes"), sum_over_line(PREMIUM, "valor_antes")
    )
    amount_delta = F.col("valor_depois") - F.col("valor_antes")
    weight = F.when(F.col("medida") == PREMIUM, -old_ratio).when(
        old_ratio.isNotNull(), 1.0
    )
    effect = weight * percentage(amount_delta, sum_over_line(PREMIUM, "valor_depois"))
    return movement_totals.withColumn(
        "efeito_pp", F.when(effect == 0, 0.0).otherwise(effect)
    )
