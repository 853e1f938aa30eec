"""Validation of claim keys, labels and settlement amounts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook import schema
from coverbook.functions.predicates import holds, is_paid
from coverbook.plans import links
from coverbook.sources.book import Book
from coverbook.sources.scratch import checkpoint

QUARANTINE_TABLE = "sinistros_quarentena"

# A paid claim must settle between this share and 100% of the amount claimed.
MIN_SETTLED_SHARE = Decimal("0.6")


def _rule_violations() -> dict[str, Column]:
    claimed = F.col("valor_reclamado")
    paid = F.col("valor_pago")
    is_out_of_range = (paid > claimed) | (
        paid < F.floor(claimed * MIN_SETTLED_SHARE, 2)
    )
    return {
        "apolice": F.col("term").isNull(),
        "status": ~holds(F.col("status").isin(*schema.CLAIM_STATUSES)),
        "data": F.col("data_ocorrencia").isNull(),
        "reclamado": ~holds(claimed > 0),
        "pago": paid.isNull() | F.when(is_paid(), is_out_of_range).otherwise(paid != 0),
    }


def check_claim_rules(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return deduplicated claims with failed rules in ``falhas`` and ``valido`` set if none failed.

    A loss outside the policy term sets ``fora_vigencia``, a warning that does not fail validation.
    """
    columns = schema.SCHEMAS[schema.CLAIMS].names
    terms = links.deduplicate_policies(policies, "data_inicio", "data_fim").select(
        "apolice_id", F.struct("data_inicio", "data_fim").alias("term")
    )
    loss_date = F.col("data_ocorrencia")
    term = F.col("term")
    failures = F.concat_ws(
        ",",
        *(
            F.when(is_violated, rule)
            for rule, is_violated in _rule_violations().items()
        ),
    )
    is_outside_term = holds(
        (loss_date < term["data_inicio"]) | (loss_date >= term["data_fim"])
    )
    return links.join_policies(claims.select(*columns), terms, "left").select(
        *columns,
        failures.alias("falhas"),
        (failures == "").alias("valido"),
        is_outside_term.alias("fora_vigencia"),
    )


def validate_claims(book: Book, output_dir: str) -> DataFrame:
    """Write valid claims to a new book, quarantine the rest and return all validation results."""
    output_book = book.revised(output_dir)
    is_valid = F.col("valido")
    results = checkpoint(check_claim_rules(book.policies, book.claims))
    tables = {
        schema.CLAIMS: results.filter(is_valid),
        QUARANTINE_TABLE: results.filter(~is_valid),
    }
    valid_claims, quarantined_claims = output_book.write(tables).values()
    return valid_claims.unionByName(quarantined_claims).select(
        "sinistro_id", "falhas", "valido", "fora_vigencia"
    )
