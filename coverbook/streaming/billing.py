"""Streaming jobs for instalment payments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.functions.arithmetic import percentage
from coverbook.functions.predicates import is_active, is_defaulted, known
from coverbook.plans import links
from coverbook.plans.billing import lapse
from coverbook.sources import delivery
from coverbook.streaming.job import StreamJob

WEEKS_PER_PERIOD = 4


def _deduplicate_payments(payments: DataFrame) -> DataFrame:
    payments_with_policy = payments.filter(known("apolice_id")).drop("valor")
    return payments_with_policy.dropDuplicates(["pagamento_id"])


class PaymentIngest(StreamJob):
    """Ingests payment CSV lines, deduplicating valid records and quarantining invalid lines."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.payments = self.history(schema.PAYMENTS)
        self.quarantine = self.history("linhas_quarentena")

    def prepare(self, lines: DataFrame) -> DataFrame:
        parsed_df = delivery.parse_lines(lines, schema.PAYMENTS)
        valid_df = (
            delivery.select_valid_records(parsed_df).drop("arquivo").dropDuplicates()
        )
        return valid_df.unionByName(
            parsed_df.filter(known("texto")), allowMissingColumns=True
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        delivery.validate_header_order(batch, schema.PAYMENTS)
        self.payments.append(
            delivery.select_valid_records(batch).drop("arquivo"), version
        )
        self.quarantine.append(
            delivery.select_rejected_lines(batch, schema.PAYMENTS), version
        )

    def read(self) -> DataFrame:
        if self.payments.version is None:
            return self.spark.createDataFrame([], schema.SCHEMAS[schema.PAYMENTS])
        return self.payments.read()


class LapseMonitor(StreamJob):
    """Maintains a billing summary for each active policy.

    The lapse risk band changes over time even without new data, so it is computed at read time.
    """

    output_mode = "update"

    def __init__(
        self, policies: DataFrame, folder: str, as_of: date | None = None
    ) -> None:
        super().__init__(policies.sparkSession, folder)
        self.as_of = as_of
        active_policies = links.deduplicate_policies(
            policies.filter(is_active()), "ramo"
        )
        self.active = self.fixed("apolices_ativas", active_policies)
        self.summaries = self.table("cobranca_por_apolice", "apolice_id")

    def prepare(self, payments: DataFrame) -> DataFrame:
        return lapse.payment_summary_by_policy(_deduplicate_payments(payments))

    def absorb(self, batch: DataFrame, version: int) -> None:
        dated_summaries = batch.filter(known("ultimo_pgto"))
        self.summaries.upsert(self.active.join(dated_summaries, "apolice_id"), version)

    def read(self) -> DataFrame:
        days_since_due = lapse.days_since_last_due(self.as_of)
        return self.summaries.read().withColumns(
            {
                "dias_sem_pagamento": days_since_due,
                "risco_lapso": lapse.lapse_band(days_since_due),
            }
        )


class DefaultRateWindows(StreamJob):
    """Maintains default rates by line of business over four-week windows starting every Monday."""

    def __init__(self, policies: DataFrame, folder: str) -> None:
        super().__init__(policies.sparkSession, folder)
        self.lines = self.fixed(
            "ramo_por_apolice", links.deduplicate_policies(policies, "ramo")
        )
        self.periods = self.table("inadimplencia_por_periodo", "ramo", "inicio", "fim")

    def prepare(self, payments: DataFrame) -> DataFrame:
        return _deduplicate_payments(payments.filter(known("data_vencimento")))

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy(
            "apolice_id", F.trunc("data_vencimento", "week").alias("week")
        ).agg(
            F.count("*").alias("total_pagamentos"),
            F.count_if(is_defaulted()).alias("pgtos_inadimplentes"),
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        window_starts = F.array(
            *(F.date_sub("week", 7 * i) for i in range(WEEKS_PER_PERIOD))
        )
        counts = (
            batch.join(self.lines, "apolice_id")
            .withColumn("inicio", F.explode(window_starts))
            .withColumn("fim", F.date_add("inicio", 7 * WEEKS_PER_PERIOD))
            .drop("apolice_id", "week")
        )
        self.periods.add_to_summary(counts, version)

    def read(self) -> DataFrame:
        default_rate = percentage("pgtos_inadimplentes", "total_pagamentos")
        return self.periods.read().withColumn("taxa_inadimplencia_pct", default_rate)
