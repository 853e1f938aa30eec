"""Policy history, reconstructed from the initial extract and the change feed.

Changes are applied in event-time order (``alterado_em``, then ``movimento_id``), regardless of
arrival time. Duplicate rows are counted once.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.functions.arithmetic import zero_if_null, total
from coverbook.functions.predicates import is_active, is_delete
from coverbook.operators import measures
from coverbook.operators.sliced_window import SlicedWindow
from coverbook.plans import links
from coverbook.sources.scratch import checkpoint

TRACKED_COLUMNS = ("cliente_id", "ramo", "premio_anual", "status")

CORRECTED, AS_KNOWN = "efetiva", "conhecida"


def policy_version_history(policies: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with the validity period of each policy version.

    A change opens a version only if it alters a tracked column, and a delete closes one without
    opening another. The version from the extract has a null ``valido_de``.
    """
    tracked = F.struct(*TRACKED_COLUMNS)
    state = F.col("state")
    changed_at = F.col("alterado_em")
    initial_states = policies.select("apolice_id", tracked.alias("state"))
    change_events = changes.select(
        "apolice_id",
        changed_at,
        "movimento_id",
        F.when(~is_delete(), tracked).alias("state"),
    )
    events = checkpoint(
        change_events.unionByName(initial_states, allowMissingColumns=True)
        .groupBy("apolice_id", changed_at)
        .agg(F.max_by(state, zero_if_null("movimento_id")).alias("state"))
    )
    policy_window = SlicedWindow.over(events, ["apolice_id"], [changed_at])
    transitions = policy_window.measure(before=measures.lag(state)).filter(
        ~state.eqNullSafe(F.col("before"))
    )
    return (
        policy_window.on(transitions)
        .measure(
            versao=measures.running_count(state.isNotNull()),
            valido_ate=measures.lead(changed_at),
        )
        .filter(state.isNotNull())
        .select(
            "apolice_id",
            "versao",
            "state.*",
            changed_at.alias("valido_de"),
            "valido_ate",
            F.col("valido_ate").isNull().alias("atual"),
        )
    )


def _is_visible_as_of(day: date, view: str) -> Column:
    is_effective = F.col("alterado_em").cast("date") <= day
    return (
        is_effective
        if view == CORRECTED
        else is_effective & (F.col("recebido_em").cast("date") <= day)
    )


def _snapshot_label(day: date, view: str) -> Column:
    return F.struct(F.lit(day).alias("data_base"), F.lit(view).alias("visao"))


def active_premium_month_end(
    policies: DataFrame, changes: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return active policy counts and premium per line at the end of each date, in two views.

    The ``conhecida`` (as-known) view uses only changes received by that date, matching a report run
    at the time. The ``efetiva`` (corrected) view adds late-arriving changes made by that date.
    """
    snapshots = [
        (day, view) for day in snapshot_dates for view in (CORRECTED, AS_KNOWN)
    ]
    policy_state = F.struct("ramo", "premio_anual")
    change = F.struct(
        "alterado_em",
        "movimento_id",
        F.when(is_active() & ~is_delete(), policy_state).alias("holding"),
    )
    latest_changes = changes.groupBy("apolice_id").agg(
        F.array(
            *(
                F.max(F.when(_is_visible_as_of(*snapshot), change))
                for snapshot in snapshots
            )
        ).alias("deciding")
    )
    initial_states = links.deduplicate_policies(
        policies.filter(is_active()), policy_state.alias("extracted")
    )

    # Policies with no changes have a null view. They are aggregated once here, and their per-line
    # totals are then added to every snapshot.
    state = F.when(F.col("change").isNull(), F.col("extracted")).otherwise(
        F.col("change.holding")
    )
    totals = (
        initial_states.join(latest_changes, "apolice_id", "full")
        .select("extracted", F.posexplode_outer("deciding").alias("view", "change"))
        .filter(state.isNotNull())
        .groupBy("view", state["ramo"].alias("ramo"))
        .agg(
            F.count("*").alias("policies"),
            F.sum(state["premio_anual"]).alias("premium"),
        )
    )
    labels = F.array(*(_snapshot_label(*snapshot) for snapshot in snapshots))
    snapshot_index = F.col("view")
    target_snapshots = F.when(snapshot_index.isNull(), labels).otherwise(
        F.array(F.get(labels, snapshot_index))
    )
    return (
        totals.select("*", F.inline(target_snapshots))
        .groupBy("data_base", "visao", "ramo")
        .agg(
            F.sum("policies").alias("total_apolices"),
            total("premium").alias("total_premios"),
        )
    )
