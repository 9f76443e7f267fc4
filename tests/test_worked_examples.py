"""Edge cases with hand-computed results for the price, history, rule and streaming jobs."""

from datetime import date, datetime, timedelta

import pytest

from matwarden.jobs import discover_jobs
from tests.made_up_data import build_arrow_table, write_tables
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.side_by_side

JOBS = discover_jobs()
START = datetime(2025, 3, 28, 12)
TICK = timedelta(microseconds=1)
HALF_HOUR = timedelta(minutes=30)
DAY = timedelta(hours=24)
WEEK = timedelta(hours=168)
# Under cross status 51, chain statuses 57 and 51 are allowed.
STATUS_MATRIX = [(51, "x", "x")]
ALLOWED, FORBIDDEN = 51, 75


def run(spark, folder, job_name, **tables):
    write_tables(
        folder, {name: build_arrow_table(name, rows) for name, rows in tables.items()}
    )
    return JOBS[job_name](spark, folder)


def make_change(
    change_id, offset, status=ALLOWED, material="M", op="U", delay=timedelta(), by="ed"
):
    values = (None,) * 4 if op == "D" else ("L1", 51, 51, status)
    return (
        change_id,
        START + offset,
        START + offset + delay,
        op,
        material,
        "p1",
        *values,
        by,
    )


def run_job_on_changes(spark, folder, job_name, changes):
    return run(
        spark, folder, job_name, status_changes=changes, status_matrix=STATUS_MATRIX
    )


def date_in_may(day):
    return day and date(2025, 5, day)


def price(row_id, first_day, last_day):
    return (
        row_id,
        "M",
        "valve",
        float(row_id),
        "EUR",
        date_in_may(first_day),
        date_in_may(last_day),
    )


def test_ratio_of_exactly_ten_is_not_an_outlier(spark, tmp_path):
    amounts = {
        "a": 0.5,
        "b": 1.0,
        "c": 10.0,
        "d": 20.0,
        "e": 100.0,
        "f": 100.5,
        "zero": 0.0,
    }
    prices = [
        (row_id, material, "", amount, "EUR")
        for row_id, (material, amount) in enumerate(amounts.items())
    ]
    listings = [(material, "p1", "L1") for material in amounts]
    result = run(spark, tmp_path, "price_outliers", prices=prices, statuses=listings)
    assert sorted(collect_rows(result)) == [
        ("a", "L1", "EUR", 0.5, 10.0, 0.05),
        ("f", "L1", "EUR", 100.5, 10.0, 10.05),
    ]


def test_adjacent_periods_have_no_overlap_or_gap(spark, tmp_path):
    periods = [
        (1, 10),
        (2, 3),
        (10, 11),
        (12, 12),
        (14, None),
        (20, 19),
        (None, 5),
        (25, 26),
    ]
    prices = [price(row_id, *period) for row_id, period in enumerate(periods)]
    result = run(spark, tmp_path, "price_validity_faults", prices=prices)
    assert sorted(collect_rows(result, "row_id", "fault", "gap_days")) == [
        (1, "overlap", None),
        (2, "overlap", None),
        (4, "gap", 1),
        (5, "inverted", None),
        (6, "no_start", None),
        (7, "overlap", None),
    ]


def test_older_price_applies_again_after_newer_price_expires(spark, tmp_path):
    prices = [price(1, 1, None), price(2, 5, 5), price(3, 5, 7), price(4, 9, 8)]
    result = run(spark, tmp_path, "effective_price_timeline", prices=prices)
    assert sorted(collect_rows(result, "period_start", "period_end", "row_id")) == [
        (date_in_may(1), date_in_may(4), 1),
        (date_in_may(5), date_in_may(5), 2),
        (date_in_may(6), date_in_may(7), 3),
        (date_in_may(8), None, 1),
    ]


def test_zero_duration_version_is_retained(spark, tmp_path):
    changes = [
        make_change(2, 0 * DAY, FORBIDDEN),
        make_change(1, 0 * DAY),
        make_change(3, 1 * DAY, FORBIDDEN),
        make_change(4, 2 * DAY, op="D"),
        *[make_change(5, 3 * DAY, FORBIDDEN)] * 2,
    ]
    history = run_job_on_changes(spark, tmp_path, "status_history", changes)
    assert sorted(collect_rows(history, "change_id", "valid_from", "valid_to")) == [
        (1, START, START),
        (2, START, START + 2 * DAY),
        (5, START + 3 * DAY, None),
    ]
    episodes = JOBS["violation_episodes"](spark, tmp_path)
    assert sorted(
        collect_rows(episodes, "change_id", "ended_at", "changes", "ending")
    ) == [
        (2, START + 2 * DAY, 2, "deleted"),
        (5, None, 1, "open"),
    ]


def test_dwell_time_starts_at_first_change_and_delete_emits_no_transition(
    spark, tmp_path
):
    events = [
        (0, 51),
        (1, 51),
        (3, 57),
        (3, 51),
        (3.5, None),
        (4, "D"),
        (5, 51),
        (6, 57),
    ]
    changes = [
        (
            make_change(change_id, days * DAY, op="D")
            if status == "D"
            else make_change(change_id, days * DAY, status)
        )
        for change_id, (days, status) in enumerate(events)
    ]
    assert_same_rows(
        collect_rows(
            run_job_on_changes(spark, tmp_path, "status_transitions", changes)
        ),
        [(51, 57, 2, 2.0, 2 / 3), (51, 0, 1, 0.5, 1 / 3), (57, 51, 1, 0.0, 1.0)],
    )


def test_status_rule_usage(spark, tmp_path):
    status_rows = [
        ("a", 51, 51),
        ("a", 51, 51),
        (None, 51, 51),
        ("b", 51, None),
        ("c", None, 57),
    ]
    listings = [
        (material, "p1", "L1", cross, 0, chain)
        for material, cross, chain in status_rows
    ]
    matrix = [*STATUS_MATRIX * 2, (None, "x")]
    assert_same_rows(
        collect_rows(
            run(
                spark,
                tmp_path,
                "status_rule_usage",
                statuses=listings,
                status_matrix=matrix,
            )
        ),
        [
            (51, 51, 3, 1, "allowed", 0.75),
            (51, 0, 1, 1, "not_allowed", 0.25),
            (51, 57, 0, 0, "unused", 0.0),
            (0, 57, 1, 1, "no_rule", 1.0),
        ],
    )


def test_plant_rule_usage(spark, tmp_path):
    listings = [
        ("a", "p2", "L1"),
        ("a", None, "L1"),
        ("b", "p2", "L1"),
        (None, "p1", "L2"),
    ]
    matrix = [("L1", "x", "no"), ("L2",), (None, "x")]
    assert_same_rows(
        collect_rows(
            run(
                spark,
                tmp_path,
                "plant_rule_usage",
                statuses=listings,
                plant_matrix=matrix,
            )
        ),
        [
            ("L1", "p2", 2, "allowed", 1.0),
            ("L1", None, 1, "not_allowed", 0.5),
            ("L1", "p1", 0, "unused", 0.0),
            ("L2", "p1", 0, "no_rule", None),
            (None, "p2", 0, "unused", None),
        ],
    )


def test_gap_of_exactly_thirty_minutes_does_not_end_session(spark, tmp_path):
    next_session_offset = 2 * HALF_HOUR + TICK
    changes = [
        *[make_change(1, timedelta(), FORBIDDEN)] * 2,
        make_change(2, HALF_HOUR, material="N"),
        make_change(3, next_session_offset),
        make_change(4, 1.5 * HALF_HOUR, by=None),
    ]
    assert sorted(
        collect_rows(
            run_job_on_changes(spark, tmp_path, "stream_edit_sessions", changes)
        )
    ) == [
        ("ed", START, START + HALF_HOUR, 2, 2, 1),
        ("ed", START + next_session_offset, START + next_session_offset, 1, 1, 0),
    ]


def test_correction_after_exactly_168_hours_is_not_overdue(spark, tmp_path):
    changes = [
        make_change(1, timedelta(), FORBIDDEN, "just in time"),
        make_change(2, WEEK, ALLOWED, "just in time"),
        make_change(3, timedelta(), FORBIDDEN, "too late"),
        make_change(4, WEEK + TICK, ALLOWED, "too late"),
        make_change(5, TICK, FORBIDDEN, "due this instant"),
        make_change(6, timedelta(), ALLOWED, "corrected before"),
        make_change(7, timedelta(), FORBIDDEN, "corrected before"),
    ]
    result = run_job_on_changes(spark, tmp_path, "stream_overdue_violations", changes)
    assert sorted(collect_rows(result, "change_id", "due_at")) == [
        (3, START + WEEK),
        (7, START + WEEK),
    ]


def test_change_arriving_after_exactly_168_hours_is_not_late(spark, tmp_path):
    changes = [
        make_change(1, timedelta(), FORBIDDEN, delay=WEEK),
        make_change(2, timedelta(), FORBIDDEN, delay=WEEK + TICK),
        make_change(3, DAY / 2 - TICK),
        make_change(4, DAY / 2, op="D"),
    ]
    assert sorted(
        collect_rows(
            run_job_on_changes(spark, tmp_path, "stream_daily_violations", changes)
        )
    ) == [
        (date(2025, 3, 28), "L1", 2, 1, 1),
        (date(2025, 3, 29), None, 1, 0, 0),
    ]
