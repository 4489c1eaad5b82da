from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.pfair import carry_over, leftover_bounds, assign_slots

QUOTAS = st.integers(1, 3) | st.integers(1, 90)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(QUOTAS, min_size=1, max_size=20), st.integers(1, 60))
def test_segment_backlog_matches_sequential_run(quotas, segment_size):
    cycle = range(sum(quotas))
    expected_backlog = []
    backlog = []
    for start in cycle[::segment_size]:
        segment = cycle[start : start + segment_size]
        assert [
            slot for slot, *_ in assign_slots(quotas, segment, expected_backlog)
        ] == list(segment)
        backlog = carry_over(backlog, leftover_bounds(quotas, segment))
        assert sorted(backlog) == sorted(expected_backlog)
