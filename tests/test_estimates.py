"""Compare sketch estimates with exact results on data large enough to force approximation."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from countersign.plans.tasks import estimates
from tests.support import at, rows_of, write_inputs


def test_approx_distinct_users_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    types = [
        {"kind": "task_type", "code_id": 1, "workflow_type": "DSR"},
        {"kind": "task_type", "code_id": 2},
    ]
    # (task type, start date, user IDs) per task. The job should exclude the last three tasks.
    specs = [
        (1, at("2024-01-31 23:59:59"), range(30_000)),
        (1, at("2024-02-01"), range(25_000, 33_000)),
        (2, at("2024-02-01"), [-1, 5_000_000_000, 5_000_000_000]),
        (2, at("2024-03-01"), [None]),
        (2, None, [1]),
        (3, at("2024-01-01"), [1]),
    ]
    tasks = [
        {"task_id": i, "task_type_id": t, "start_date": s}
        for i, (t, s, _) in enumerate(specs)
    ]
    pairs = [
        (task_id, user) for task_id, (*_, users) in enumerate(specs) for user in users
    ]
    rows = [
        {"task_user_id": i, "task_id": t, "user_id": u}
        for i, (t, u) in enumerate(pairs)
    ]

    def estimate(name, assignments):
        folder = tmp_path / name
        data_dir = write_inputs(
            folder, ref_codes=types, fact_task=tasks, rel_task_user=assignments
        )
        return {
            r[:2]: r[2:]
            for r in rows_of(estimates.approx_active_assignees(spark, data_dir))
        }

    exact_counts = {
        ("DSR", "2024-01"): (30_000, 30_000),
        ("DSR", "2024-02"): (8_000, 8_000),
        ("DSR", "all"): (38_000, 33_000),
        (None, "2024-02"): (3, 2),
        (None, "all"): (3, 2),
    }
    actual = estimate("once", rows)
    with_duplicates = estimate("twice", rows[::-1] + rows)
    assert actual.keys() == exact_counts.keys()
    for group, (assignment_count, user_count) in exact_counts.items():
        assert actual[group][0] == assignment_count
        assert abs(actual[group][1] - user_count) <= 0.05 * user_count
        assert with_duplicates[group] == (2 * assignment_count, actual[group][1])


def test_duration_quantiles_are_observed_values_within_rank_tolerance(spark, deliver):
    rng, start = random.Random(1), at("2024-01-01")
    durations = {
        1: sorted(int(rng.paretovariate(1.5) * 1000) for _ in range(60_000)),
        2: [0] * 95 + [60] * 5,
        3: [7],
    }
    samples = [(type_id, s) for type_id, seconds in durations.items() for s in seconds]
    samples += [(3, -5), (None, 9)]
    rng.shuffle(samples)
    tasks = [
        {
            "task_id": i,
            "task_type_id": t,
            "start_date": start,
            "end_date": start + timedelta(0, s),
        }
        for i, (t, s) in enumerate(samples)
    ]
    open_task = {"task_id": -1, "task_type_id": 4, "start_date": start}
    actual = rows_of(
        estimates.approx_task_durations(spark, deliver(fact_task=[*tasks, open_task]))
    )
    assert [row[:2] for row in actual] == [
        (type_id, len(s)) for type_id, s in durations.items()
    ]
    for type_id, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            low_rank, high_rank = (
                bisect(durations[type_id], value)
                for bisect in (bisect_left, bisect_right)
            )
            assert low_rank < high_rank
            assert (
                low_rank <= (probability + 0.01) * count
                and high_rank >= (probability - 0.01) * count
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark, deliver):
    user_ids = [1] * 20_000 + [2] * 600 + [3] * 299 + list(range(100, 39_201))
    pairs = [("DEV", user) for user in user_ids] + [
        ("dev", -7),
        ("DEV", None),
        (None, 1),
    ]
    random.Random(2).shuffle(pairs)
    rows = [
        {"task_user_id": i, "role_type_code": role, "user_id": user}
        for i, (role, user) in enumerate(pairs)
    ]
    exact_counts = defaultdict(Counter)
    for role, user in pairs:
        exact_counts[role][user] += 1

    actual = rows_of(
        estimates.approx_busiest_assignees(spark, deliver(rel_task_user=rows))
    )
    assert [row[:3] for row in actual] == [
        ("DEV", 1, 60_000),
        ("DEV", 2, 60_000),
        ("dev", -7, 1),
    ]
    for role, user, role_count, approx_count in actual:
        assert abs(approx_count - exact_counts[role][user]) <= 0.005 * role_count
