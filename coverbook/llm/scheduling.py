"""Earliest-deadline-first scheduling of single-slot jobs, without a sequential pass over the slots.

Assigning each slot to the highest-priority released job is equivalent to assigning each job, in
priority order, the first free slot at or after its release. The set of slots filled this way does
not depend on job order, so it can be computed with running sums over time. Jobs are therefore
ranked by priority, and their slots are recursively partitioned into narrower bands of ranks until a
band can be scheduled within one row. The constants below affect performance, never the result.

Idle slots are excluded during scheduling. The resulting timeline has no gaps and can be divided
into equal-length spans, so a split needs no sampled range boundaries and the size of its query plan
is independent of the number of jobs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.llm.columns import bind
from coverbook.operators import measures
from coverbook.operators.sliced_window import SlicedWindow
from coverbook.operators.width import Width
from coverbook.sources.scratch import staged

BANDS_PER_SPLIT = 16
JOBS_PER_ROW = 256
SLOTS_PER_SPAN = 1_024


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def _remove_idle_slots(jobs: DataFrame) -> DataFrame:
    """Shift each ``release`` earlier by the number of ``idle`` slots before it.

    No slot is idle while a job is waiting, so the same offset applies to the job's assigned slot.
    """
    window = SlicedWindow.over(jobs, [], ["release", "rank"])
    queue = window.measure(place=measures.position())
    release = F.col("release")
    with_idle_counts = window.on(queue).measure(
        idle=measures.running_max(release - F.col("place") + 1)
    )
    return with_idle_counts.select(*jobs.columns, "idle").withColumn(
        "release", release - F.col("idle")
    )


def _compute_slot_surplus(events: DataFrame) -> DataFrame:
    """Add the running surplus of slots over releases (``lead``) and its previous ``peak``.

    Both are computed per span and ``front``, where front n is the prefix of sub-bands up to n.
    Exploding the fronts into rows lets them share one window expression.
    """
    fronts = F.explode(F.sequence("first_front", F.lit(BANDS_PER_SPLIT - 1)))
    span_window = Window.partitionBy("band", "span", "front").orderBy("slot", "step")
    running_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        events.withColumn("front", fronts)
        .withColumn("lead", F.sum("step").over(running_window))
        .withColumn("peak", F.max(F.col("lead") - F.col("step")).over(running_window))
    )


def _compute_backlogs(events: DataFrame) -> DataFrame:
    """Count the jobs ``waiting`` at the start of each span, per band and front."""
    span_totals = (
        _compute_slot_surplus(events)
        .groupBy("band", "span", "front")
        .agg(F.sum("step").alias("gain"), F.max("lead").alias("rise"))
    )
    front_window = Window.partitionBy("band", "front").orderBy("span")
    preceding_window = front_window.rowsBetween(Window.unboundedPreceding, -1)
    peak_surplus = F.greatest(
        F.max(F.col("lead") + F.col("rise")).over(preceding_window), F.lit(0)
    )
    return (
        span_totals.withColumn(
            "lead", F.coalesce(F.sum("gain").over(preceding_window), F.lit(0))
        )
        .withColumn("waiting", peak_surplus - F.col("lead"))
        .filter(F.col("waiting") > 0)
        .groupBy("band", "span")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("front", "waiting"))).alias(
                "waiting"
            )
        )
    )


def _split_bands(
    jobs: DataFrame, slots: DataFrame, width: int, parallelism: Width
) -> DataFrame:
    """Partition each band's slots among its sub-bands of ``width`` ranks each."""
    sub_band = integer_divide(F.col("rank"), width)
    # Any number of jobs can share a release, so pre-aggregate them to avoid skew in that span.
    releases = jobs.groupBy(
        integer_divide(sub_band, BANDS_PER_SPLIT).alias("band"),
        F.col("release").alias("slot"),
        (sub_band % BANDS_PER_SPLIT).alias("first_front"),
    ).agg((-F.count("*")).alias("step"))
    events = releases.unionByName(
        slots.withColumns({"first_front": F.lit(0), "step": F.lit(1)})
    )
    events_with_span = events.withColumn(
        "span", integer_divide(F.col("slot"), SLOTS_PER_SPAN)
    )
    partitioned = parallelism.spread(events_with_span, "band", "span")

    # A front leaves a slot unused if none of its jobs is waiting. This happens when its slot
    # surplus reaches a new peak that also exceeds the backlog.
    is_unused = F.col("lead") > F.greatest("peak", F.try_element_at("waiting", "front"))
    return (
        _compute_slot_surplus(
            partitioned.join(
                _compute_backlogs(partitioned).hint("merge"), ["band", "span"], "left"
            )
        )
        .filter(F.col("step") > 0)
        .groupBy("band", "span", "slot")
        .agg(F.count_if(is_unused).alias("passed_on"))
        .select(
            (F.col("band") * BANDS_PER_SPLIT + F.col("passed_on")).alias("band"), "slot"
        )
    )


def _assign_slots(jobs: DataFrame, slots: DataFrame) -> DataFrame:
    """Assign each leaf band's slots to its jobs in priority order."""

    def assign_job(state: Column, job: Column) -> Column:
        def reserve_slot(slot: Column) -> Column:
            taken_slots = F.concat(state["taken"], F.array(slot))
            return F.struct(
                F.array_remove(state["free"], slot).alias("free"),
                taken_slots.alias("taken"),
            )

        eligible_slots = F.filter(state["free"], lambda slot: slot >= job["release"])
        return bind(F.array_min(eligible_slots), reserve_slot)

    queues = jobs.groupBy(
        integer_divide(F.col("rank"), JOBS_PER_ROW).alias("band")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("rank", *jobs.drop("rank").columns))
        ).alias("job")
    )
    bands = queues.join(
        slots.groupBy("band").agg(F.collect_list("slot").alias("free")), "band"
    )
    initial_state = F.struct("free", F.array().cast("array<long>").alias("taken"))
    assignments = bands.select(
        "job", F.aggregate("job", initial_state, assign_job)["taken"].alias("slot")
    )
    return assignments.select(F.inline(F.arrays_zip("job", "slot"))).select(
        "job.*", "slot"
    )


def schedule_earliest_deadline_first(
    jobs: DataFrame, tie_break: Sequence[str]
) -> DataFrame:
    """Assign each job a ``slot`` based on its ``release`` and ``deadline``.

    A slot is idle only if no job is waiting. The ``tie_break`` columns must uniquely order jobs
    with equal deadlines. ``jobs`` is read several times and should be a scan or a checkpoint.
    """
    window = SlicedWindow.over(jobs, [], ["deadline", *tie_break])
    numbered_jobs = window.measure(rank=measures.position())
    ranked_jobs = staged(
        numbered_jobs.select(*jobs.columns, (F.col("rank") - 1).alias("rank"))
    )

    band_widths = []
    width = JOBS_PER_ROW
    job_count = ranked_jobs.count()
    while width < job_count:
        band_widths.append(width)
        width *= BANDS_PER_SPLIT
    compacted_jobs = staged(_remove_idle_slots(ranked_jobs))
    # Each job contributes at most one release event and one slot event per front.
    parallelism = Width.for_rows(jobs.sparkSession, 2 * BANDS_PER_SPLIT * job_count)
    slots = compacted_jobs.select(
        F.lit(0).cast("long").alias("band"), F.col("rank").alias("slot")
    )
    for width in reversed(band_widths):
        slots = staged(_split_bands(compacted_jobs, slots, width, parallelism))
    restored_times = {name: F.col(name) + F.col("idle") for name in ("release", "slot")}
    return (
        _assign_slots(compacted_jobs, slots)
        .withColumns(restored_times)
        .drop("rank", "idle")
    )
