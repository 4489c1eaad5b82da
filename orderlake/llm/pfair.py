"""Build the earliest-deadline-first schedule for a Pfair cycle of any length.

A lane (a queue of jobs) with quota q has q jobs in a cycle of sum(quotas) slots. Each Spark task
schedules one chunk of the cycle. It depends on earlier chunks only through the jobs that they left
pending, of which there is at most one per lane.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, batched, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlake.session import shuffle_partitions

# Fewer slots than this aren't worth a second task. The value never affects the schedule.
SLOTS_PER_CHUNK = 50_000

_BATCH_ROWS = 10_000
_COLUMNS = ["slot", "release", "deadline", "lane", "turn"]

# Jobs that are released but not yet scheduled, as (deadline, lane, job index).
PendingHeap = list[tuple[int, int, int]]


def build_schedule(
    spark: SparkSession, quotas: Sequence[int], job_counts: Sequence[int], n_slots: int
) -> DataFrame:
    """Return each job's ``slot``, ``release`` and ``deadline``, keyed by ``lane`` and ``turn``.

    ``turn`` is the job's index within its lane. Only the first ``job_counts[lane]`` jobs of each
    lane are included, and only if they fall in the first ``n_slots`` slots.
    """
    n_tasks = max(min(-(-n_slots // SLOTS_PER_CHUNK), shuffle_partitions(spark)), 1)
    chunks = [
        range(*ends)
        for ends in pairwise(n_slots * i // n_tasks for i in range(n_tasks + 1))
    ]
    bounds, period = [], sum(quotas)
    if n_tasks > 1:
        chunks_rdd = spark.sparkContext.parallelize(chunks[:-1], n_tasks - 1)
        bounds = chunks_rdd.map(partial(leftover_bounds, quotas)).collect()
    backlogs = list(accumulate(bounds, carry_over, initial=[]))

    def schedule_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (slot, job * period // quotas[lane], deadline, lane, job)
            for batch in batches
            for i in batch["id"].to_pylist()
            for slot, deadline, lane, job in assign_slots(
                quotas, chunks[i], sorted(backlogs[i])
            )
            if job < job_counts[lane]
        )
        for row_batch in batched(rows, _BATCH_ROWS):
            yield pa.record_batch(
                [pa.array(col, pa.int64()) for col in zip(*row_batch)], _COLUMNS
            )

    schema = ", ".join(f"{name} long" for name in _COLUMNS)
    return spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
        schedule_chunks, schema
    )


def assign_slots(
    quotas: Sequence[int], stretch: range, pending: PendingHeap
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each slot in ``stretch`` with the deadline, lane and index of its assigned job.

    The ``pending`` heap starts as the backlog from earlier slots and is updated in place. Deadline
    ties are broken by the lowest lane index.
    """
    period = sum(quotas)
    first_jobs = enumerate(_released_before(quotas, stretch.start))
    release_heap = sorted(
        (job * period // quotas[lane], lane, job) for lane, job in first_jobs
    )
    for slot in stretch:
        while release_heap[0][0] <= slot:
            _, lane, job = release_heap[0]
            next_release, remainder = divmod((job + 1) * period, quotas[lane])
            heapq.heappush(pending, (next_release + (remainder > 0), lane, job))
            heapq.heapreplace(release_heap, (next_release, lane, job + 1))
        if pending:
            yield slot, *heapq.heappop(pending)


def leftover_bounds(
    quotas: Sequence[int], stretch: range
) -> tuple[PendingHeap, PendingHeap]:
    """Return lower and upper bounds on the jobs left pending after the slots in ``stretch``.

    The lower bound gives the incoming backlog the lowest priority, the upper bound the highest.
    """
    backlog_size = sum(_released_before(quotas, stretch.start)) - stretch.start
    lower, upper = [], [(-1, -1, -1)] * backlog_size
    for pending in (lower, upper):
        deque(assign_slots(quotas, stretch, pending), maxlen=0)
    return lower, upper


def carry_over(
    backlog: PendingHeap, bounds: tuple[PendingHeap, PendingHeap]
) -> PendingHeap:
    """Return the jobs a chunk leaves pending, given its ``leftover_bounds`` and actual ``backlog``.

    The number of pending jobs is fixed. Those in the lower bound are always pending. The rest are
    the jobs with the latest deadlines among the backlog and the jobs that it could displace.
    """
    lower, upper = bounds
    return lower + heapq.nlargest(
        len(upper) - len(lower), {*backlog, *upper} - {*lower}
    )


def _released_before(quotas: Sequence[int], slot: int) -> list[int]:
    period = sum(quotas)
    return [-(-slot * quota // period) for quota in quotas]
