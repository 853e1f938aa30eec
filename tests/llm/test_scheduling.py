import heapq
import random

import pytest

from coverbook.llm import scheduling
from coverbook.llm.scheduling import schedule_earliest_deadline_first
from coverbook.sources.scratch import staged
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


def bursts(count):
    """Generate jobs with simultaneous releases, a backlog, sparse arrivals and a long idle gap."""
    rng = random.Random(0)
    periods = [(3, 1), (3, count // 4), (count, count // 3), (2**60, count // 8)]
    releases = [
        start + rng.randrange(length) for start, length in rng.choices(periods, k=count)
    ]
    return [
        (i, release, release + rng.randrange(1, count))
        for i, release in enumerate(releases)
    ]


def reference_schedule(jobs):
    unreleased = sorted(jobs, key=lambda job: -job[1])
    ready_queue = []
    slot = 0
    while unreleased or ready_queue:
        slot = slot if ready_queue else max(slot, unreleased[-1][1])
        while unreleased and unreleased[-1][1] <= slot:
            job = unreleased.pop()
            heapq.heappush(ready_queue, (job[2], job))
        yield *heapq.heappop(ready_queue)[1], slot
        slot += 1


def schedule_jobs(spark, jobs):
    jobs_df = staged(
        spark.createDataFrame(jobs, "id long, release long, deadline long")
    )
    return schedule_earliest_deadline_first(jobs_df, ["id"])


@pytest.mark.parametrize("span", [1, 37])
def test_carries_backlog_across_spans_and_preserves_idle_gaps(spark, monkeypatch, span):
    monkeypatch.setattr(scheduling, "JOBS_PER_ROW", 8)
    monkeypatch.setattr(scheduling, "SLOTS_PER_SPAN", span)
    jobs = bursts(2_000)
    assert_same_rows(
        collect_tuples(schedule_jobs(spark, jobs)), list(reference_schedule(jobs))
    )


def test_physical_plans_stay_small_for_long_schedule(spark, monkeypatch):
    plan_sizes = []

    def record_plan_size_and_stage(df):
        plan_sizes.append(len(get_physical_plan(df)))
        return staged(df)

    monkeypatch.setattr(scheduling, "staged", record_plan_size_and_stage)
    jobs = bursts(10_000)
    assert_same_rows(
        collect_tuples(record_plan_size_and_stage(schedule_jobs(spark, jobs))),
        list(reference_schedule(jobs)),
    )
    assert max(plan_sizes) < 40_000
