"""Entity resolution for customers registered more than once, by exact or fuzzy name match.

Duplicate policies are counted once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import zero_if_null, total
from coverbook.functions.predicates import earns_premium, known
from coverbook.functions.text import folded_name
from coverbook.operators.graphs import connected_components
from coverbook.operators.near_texts import single_edit_edges
from coverbook.operators.skew import salted_join
from coverbook.plans import links
from coverbook.sources.scratch import staged

# Shorter names produce too many false matches at edit distance 1.
MIN_NAME_LENGTH = 8

_BLOCKING_KEYS = ("estado", "segmento")


def _name_match_edges(customers: DataFrame) -> DataFrame:
    """Build edges between customers whose normalised names are within edit distance 1.

    Matching is blocked by state and segment. Exact matches are linked to the lowest customer id
    with that name, and only that id is used for fuzzy matching.
    """
    block = F.col("name.block")
    text = F.col("name.text")
    match_key = F.struct(
        F.struct(*_BLOCKING_KEYS).alias("block"), folded_name("nome").alias("text")
    )
    candidates = customers.filter(known(*_BLOCKING_KEYS))
    nodes = staged(
        candidates.select(F.col("cliente_id").alias("node"), match_key.alias("name"))
    )
    nodes = nodes.filter(F.length(text) >= MIN_NAME_LENGTH)

    name_groups = nodes.groupBy("name").agg(
        F.min("node").alias("lower"), F.count("*").alias("bearers")
    )
    exact_matches = salted_join(nodes, name_groups.filter(F.col("bearers") > 1), "name")
    fuzzy_edges = single_edit_edges(
        name_groups.select(F.col("lower").alias("node"), block, text)
    )
    return fuzzy_edges.unionByName(
        exact_matches.filter(F.col("node") != F.col("lower")).select("node", "lower")
    )


def customer_identity_groups(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Return each customer's identity group, with the group's size and total lifetime value.

    Two customers in the same state and segment match if their names are within edit distance 1,
    ignoring case, accents and punctuation. A group is a connected component of those matches,
    identified by its lowest customer id.
    """
    components = connected_components(_name_match_edges(customers)).withColumnRenamed(
        "node", "cliente_id"
    )
    ltv_by_customer = (
        links.deduplicate_policies(
            policies.filter(earns_premium()), "cliente_id", "premio_anual"
        )
        .groupBy("cliente_id")
        .agg(F.sum("premio_anual").alias("ltv"))
    )
    members = staged(
        customers.join(components, "cliente_id", "left")
        .join(ltv_by_customer, "cliente_id", "left")
        .select("cliente_id", F.coalesce("root", "cliente_id").alias("grupo_id"), "ltv")
    )
    duplicate_groups = (
        members.groupBy("grupo_id")
        .agg(F.count("*").alias("size"), total("ltv").alias("group_ltv"))
        .filter(F.col("size") > 1)
    )
    return salted_join(members, duplicate_groups, "grupo_id", "left").select(
        "cliente_id",
        "grupo_id",
        F.coalesce("size", F.lit(1)).alias("tamanho_grupo"),
        zero_if_null(F.coalesce("group_ltv", "ltv")).alias("ltv_grupo"),
    )
