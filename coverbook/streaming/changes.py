"""Streaming jobs for CDC feeds with late, duplicate and out-of-order events."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.functions.arithmetic import zero_if_null, ratio
from coverbook.functions.predicates import (
    earns_premium,
    is_active,
    is_decided,
    is_open,
    is_paid,
)
from coverbook.operators import measures
from coverbook.operators.sliced_window import SlicedWindow
from coverbook.plans import links
from coverbook.plans.loss.by_line import with_loss_ratio_health
from coverbook.sources.changing_table import CdcTable
from coverbook.sources.scratch import staged_briefly
from coverbook.streaming.job import StreamJob

LATE_AFTER_HOURS = 24


class ClaimStates(StreamJob):
    """Maintains the current status, first decision and reopen count of each claim in the feed.

    A late event can fall between any two earlier events, so the change history is also stored.
    Each batch recomputes the state of the affected claims from that history.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.changes = self.history(schema.CLAIM_CHANGES, "sinistro_id")
        self.states = self.table("situacao_por_sinistro", "sinistro_id")

    def prepare(self, changes: DataFrame) -> DataFrame:
        deadline = F.timestamp_add(
            "HOUR", F.lit(LATE_AFTER_HOURS), F.col("alterado_em")
        )
        is_late = (F.col("recebido_em") > deadline).alias("late")
        return changes.select(
            "sinistro_id",
            "alterado_em",
            "movimento_id",
            "status",
            "valor_pago",
            is_late,
        ).dropDuplicates(["movimento_id"])

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.changes.append(batch, version)
        affected_history = self.changes.read(near=batch).join(
            batch, "sinistro_id", "left_semi"
        )
        with staged_briefly(self.spark, affected_history) as changes:
            self.states.upsert(self._states(changes), version)

    def read(self) -> DataFrame:
        return self.states.read()

    @staticmethod
    def _states(changes: DataFrame) -> DataFrame:
        order_columns = ["alterado_em", "movimento_id"]
        return (
            SlicedWindow.over(changes, ["sinistro_id"], order_columns)
            .measure(after_decision=measures.lag(is_decided()))
            .groupBy("sinistro_id")
            .agg(
                F.max_by("status", F.struct(*order_columns)).alias("status"),
                F.max_by("valor_pago", F.struct(*order_columns)).alias("valor_pago"),
                F.max("alterado_em").alias("alterado_em"),
                F.count("*").alias("qtd_movimentos"),
                F.min(F.when(is_decided(), F.col("alterado_em"))).alias(
                    "primeira_decisao"
                ),
                F.count_if(is_open() & F.col("after_decision")).alias("reaberturas"),
                F.count_if("late").alias("movimentos_atrasados"),
            )
        )


class _IncrementalTotals(StreamJob):
    """Base class for incrementally maintained aggregates over a CDC table.

    Each change retracts the contribution of the row it replaces, so only changed rows are read.
    """

    def __init__(self, snapshot: DataFrame, table: str, folder: str) -> None:
        super().__init__(snapshot.sparkSession, folder)
        self.rows = CdcTable(self.spark, folder, table)
        self.rows.load(snapshot)

    def condense(self, batch: DataFrame) -> DataFrame:
        return self.rows.deciding(batch)

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.rows.merge(batch, version)
        self.adjust()

    @abstractmethod
    def adjust(self) -> None:
        """Apply the latest batch's delta to the totals, or the full snapshot on initial load."""


class LossRatioByLine(_IncrementalTotals):
    """Maintains loss ratios by line of business as claims are filed, paid, corrected or reopened."""

    def __init__(self, policies: DataFrame, claims: DataFrame, folder: str) -> None:
        super().__init__(claims, schema.CLAIMS, folder)
        policy_lookup = links.deduplicate_policies(
            policies, "ramo", "premio_anual", is_active().alias("active")
        )
        self.policies = self.fixed("ramo_por_apolice", policy_lookup)
        self.lines = self.table("sinistralidade_por_ramo", "ramo")
        self.adjust()

    def adjust(self) -> None:
        sign = F.col("sign")
        claim_deltas = (
            self.rows.last_difference()
            .filter(is_paid())
            .groupBy("apolice_id")
            .agg(
                F.sum(sign).alias("claims"),
                F.sum(sign * F.col("valor_pago")).alias("paid"),
            )
            .join(self.policies, "apolice_id")
            .select("ramo", "claims", "paid")
        )
        # Policies are static, so their premiums are added only once, during the initial load.
        premiums = self.policies.filter(
            F.col("active") & F.lit(self.lines.version is None)
        ).select(
            "ramo", F.lit(1).alias("policies"), F.col("premio_anual").alias("premium")
        )
        deltas = claim_deltas.unionByName(premiums, allowMissingColumns=True)
        self.lines.add_to_summary(deltas, self.rows.version)

    def read(self) -> DataFrame:
        return with_loss_ratio_health(
            self.lines.read()
            .filter(F.col("policies") > 0)
            .select(
                "ramo",
                zero_if_null("premium").alias("total_premios"),
                zero_if_null("claims").alias("total_sinistros"),
                zero_if_null("paid").alias("total_pago"),
            )
        )


class CustomerValues(_IncrementalTotals):
    """Maintains customer lifetime value as policies are issued, repriced, transferred or ended."""

    def __init__(self, policies: DataFrame, folder: str) -> None:
        super().__init__(policies, schema.POLICIES, folder)
        self.values = self.table("valor_por_cliente", "cliente_id")
        self.adjust()

    def adjust(self) -> None:
        sign = F.col("sign")
        premium = F.col("premio_anual")
        deltas = (
            self.rows.last_difference()
            .filter(earns_premium() & F.col("cliente_id").isNotNull())
            .groupBy("cliente_id")
            .agg(
                F.sum(sign).alias("total_apolices"),
                F.sum(F.when(premium.isNotNull(), sign)).alias("priced"),
                F.sum(sign * premium).alias("premium"),
            )
        )
        self.values.add(deltas, self.rows.version)

    def read(self) -> DataFrame:
        lifetime_value = F.when(F.col("priced") > 0, F.col("premium"))
        return (
            self.values.read()
            .filter(F.col("total_apolices") > 0)
            .select(
                "cliente_id",
                "total_apolices",
                lifetime_value.alias("ltv_estimado"),
                ratio(lifetime_value, "total_apolices").alias("ticket_medio"),
            )
        )
