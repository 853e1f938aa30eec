"""Streaming jobs for incoming claims."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import total
from coverbook.functions.dates import days_between
from coverbook.functions.predicates import is_defaulted, known
from coverbook.operators.skew import salted_join
from coverbook.plans.claims.trend import paid_claims_by_month
from coverbook.sources.scratch import staged_briefly
from coverbook.streaming.job import StreamJob

BURST_GAP_DAYS = 30
MIN_BURST_CLAIMS = 2
DEFAULT_LOOKBACK_DAYS = 60


def claims_and_defaults(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Union claims and defaulted payments into a deduplicated stream with event date ``day``."""
    claim_events = claims.select(
        "apolice_id", "sinistro_id", F.col("data_ocorrencia").alias("day")
    )
    default_events = payments.filter(is_defaulted()).select(
        "apolice_id", "pagamento_id", F.col("data_vencimento").alias("day"), "valor"
    )
    events = claim_events.unionByName(default_events, allowMissingColumns=True).filter(
        known("apolice_id")
    )
    return events.dropDuplicates(["sinistro_id", "pagamento_id"])


class PaidClaimsByMonth(StreamJob):
    """Maintains monthly totals for the trend report. As in the report, duplicates are counted."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.months = self.table("sinistros_por_mes", "mes")

    def prepare(self, claims: DataFrame) -> DataFrame:
        return paid_claims_by_month(claims)

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.months.replace(batch, version)

    def read(self) -> DataFrame:
        return self.months.read()


class ClaimBursts(StreamJob):
    """Sessionizes each policy's claims into bursts with at most 30 days between claims.

    Spark's session windows either drop late rows or emit every session in every batch. This job
    instead stores a policy's sessions as date intervals, at most one per calendar month, and each
    batch merges intervals only for the affected policies. A late claim can thus merge two sessions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.runs = self.table("sequencias_por_apolice", "apolice_id")

    def prepare(self, claims: DataFrame) -> DataFrame:
        return (
            claims.filter(known("apolice_id", "data_ocorrencia"))
            .select("sinistro_id", "apolice_id", "data_ocorrencia", "valor_reclamado")
            .dropDuplicates(["sinistro_id"])
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        loss_date = F.col("data_ocorrencia")
        return batch.groupBy(
            "apolice_id", loss_date.alias("inicio"), loss_date.alias("fim")
        ).agg(
            F.count("*").alias("qtd_sinistros"),
            total("valor_reclamado").alias("total_reclamado"),
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        intervals = (
            batch
            if self.runs.version is None
            else batch.unionByName(self._spans(batch))
        )
        policy_window = Window.partitionBy("apolice_id").orderBy("inicio")
        max_prior_end = F.max("fim").over(
            policy_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged_interval = F.struct(
            F.min("inicio").alias("inicio"),
            F.max("fim").alias("fim"),
            F.sum("qtd_sinistros").alias("qtd_sinistros"),
            F.sum("total_reclamado").alias("total_reclamado"),
        )
        sessions = (
            intervals.withColumn(
                "after_gap", days_between(max_prior_end, "inicio") > BURST_GAP_DAYS
            )
            .withColumn("run", F.count_if("after_gap").over(policy_window))
            .groupBy("apolice_id", "run")
            .agg(merged_interval.alias("span"))
            .groupBy("apolice_id")
            .agg(F.collect_list("span").alias("spans"))
        )
        self.runs.upsert(sessions, version)

    def read(self) -> DataFrame:
        return self._spans().filter(F.col("qtd_sinistros") >= MIN_BURST_CLAIMS)

    def _spans(self, policy_keys: DataFrame | None = None) -> DataFrame:
        return self.runs.read(policy_keys).select("apolice_id", F.inline("spans"))


class ClaimsAfterDefault(StreamJob):
    """Flags claims that occur within 60 days after a payment default on the same policy.

    A stream-stream join would pair every claim on a group policy with each of its defaults. This
    job instead aggregates defaults by day and evaluates one lookback window per policy and day.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = self.history("eventos", "apolice_id")
        self.flagged_days = self.table("dias_sinalizados", "policy_day")

    def prepare(self, claims: DataFrame, payments: DataFrame) -> DataFrame:
        return claims_and_defaults(claims, payments)

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("apolice_id", "day", "sinistro_id").agg(
            F.count("pagamento_id").alias("defaults"), F.sum("valor").alias("unpaid")
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.events.append(batch.filter(known("day")), version)
        day = F.col("day")
        affected_ranges = batch.groupBy("apolice_id").agg(
            F.min(day).alias("first"),
            F.date_add(F.max(day), DEFAULT_LOOKBACK_DAYS).alias("last"),
        )
        # Both join inputs are materialized and the output is regrouped, so Spark can split a
        # skewed policy's events across tasks.
        with staged_briefly(self.spark, affected_ranges) as date_ranges:
            events = self.events.read(near=date_ranges).join(date_ranges, "apolice_id")
            self.flagged_days.upsert(self._flagged(events), version)

    @staticmethod
    def _flagged(events: DataFrame) -> DataFrame:
        """Return claim dates from ``first`` to ``last`` with a default in the lookback window."""
        day = F.col("day")
        policy_window = Window.partitionBy("apolice_id").orderBy(F.unix_date(day))
        lookback = policy_window.rangeBetween(-DEFAULT_LOOKBACK_DAYS, Window.currentRow)
        return (
            events.filter(
                day.between(F.date_sub("first", DEFAULT_LOOKBACK_DAYS), F.col("last"))
            )
            .groupBy(F.struct("apolice_id", day).alias("policy_day"))
            .agg(
                F.sum("defaults").alias("defaults"),
                total("unpaid").alias("unpaid"),
                F.bool_or(F.isnotnull("sinistro_id") & (day >= F.col("first"))).alias(
                    "affected"
                ),
            )
            .select("*", "policy_day.*")
            .select(
                "policy_day",
                "affected",
                F.sum("defaults").over(lookback).alias("pgtos_inadimplentes"),
                F.max(F.when(F.col("defaults") > 0, day))
                .over(lookback)
                .alias("last_default"),
                F.sum("unpaid").over(lookback).alias("valor_inadimplente"),
            )
            .filter(F.col("affected") & (F.col("pgtos_inadimplentes") > 0))
            .drop("affected")
        )

    def read(self) -> DataFrame:
        join_key = F.struct("apolice_id", "day").alias("policy_day")
        claims = (
            self.events.read()
            .filter(known("sinistro_id"))
            .select("sinistro_id", join_key)
        )
        return salted_join(claims, self.flagged_days.read(), "policy_day").select(
            "sinistro_id",
            "policy_day.apolice_id",
            F.col("policy_day.day").alias("data_ocorrencia"),
            "pgtos_inadimplentes",
            F.col("last_default").alias("ultima_inadimplencia"),
            "valor_inadimplente",
        )
