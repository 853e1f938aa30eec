"""Highest-risk customers per state, updated incrementally from claim and instalment streams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverbook.functions.predicates import known
from coverbook.plans import links
from coverbook.plans.risk.ranking import risk_ranking_order
from coverbook.streaming.claims import claims_and_defaults
from coverbook.streaming.job import StreamJob

WATCHLIST_SIZE_PER_STATE = 10

_CUSTOMER_COLUMNS = ("estado", "cliente_id", "score_risco")
_COUNT_COLUMNS = ("qtd_sinistros", "pgtos_inadimplentes")


def _top_customers_by_state(candidates: DataFrame) -> DataFrame:
    # Spark also applies the row_number limit before the shuffle, so large states don't cause skew.
    rank = F.row_number().over(
        Window.partitionBy("estado").orderBy(*risk_ranking_order())
    )
    ranked = candidates.withColumn("posicao", rank).filter(
        F.col("posicao") <= WATCHLIST_SIZE_PER_STATE
    )
    return ranked.select(
        "estado", F.col("posicao").cast("long"), *_CUSTOMER_COLUMNS[1:], *_COUNT_COLUMNS
    )


class RiskWatchlist(StreamJob):
    """Maintains claim and default counts per customer and the ten riskiest customers per state.

    Counts never decrease, so only customers updated in a batch can enter the watchlist. Each batch
    re-ranks just those customers and the current watchlist, rather than all customers.
    """

    def __init__(self, customers: DataFrame, policies: DataFrame, folder: str) -> None:
        super().__init__(customers.sparkSession, folder)
        self.customers = self.fixed("clientes", customers.select(*_CUSTOMER_COLUMNS))
        policyholders = links.deduplicate_policies(
            policies.filter(known("cliente_id")), "cliente_id"
        )
        self.holders = self.fixed("titulares", policyholders)
        self.counts = self.table("contagens_por_cliente", "cliente_id")
        self.watchlist = self.table("lista_de_observacao", "cliente_id")
        zero_counts = self.customers.withColumns(
            dict.fromkeys(_COUNT_COLUMNS, F.lit(0).cast("long"))
        )
        self.watchlist.replace(_top_customers_by_state(zero_counts), 0)

    def prepare(self, claims: DataFrame, payments: DataFrame) -> DataFrame:
        return claims_and_defaults(claims, payments)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("apolice_id").agg(
            F.count("sinistro_id").alias("qtd_sinistros"),
            F.count("pagamento_id").alias("pgtos_inadimplentes"),
        )

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        count_deltas = (
            batch_df.join(self.holders, "apolice_id")
            .groupBy("cliente_id")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
        self.counts.add(count_deltas, version)
        candidates = (
            self.customers.join(self.counts.batch(version), "cliente_id")
            .unionByName(self.watchlist.read().drop("posicao"))
            .groupBy(*_CUSTOMER_COLUMNS)
            .agg(*(F.max(name).alias(name) for name in _COUNT_COLUMNS))
        )
        self.watchlist.replace(_top_customers_by_state(candidates), version)

    def read(self) -> DataFrame:
        return self.watchlist.read()
