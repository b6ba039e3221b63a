"""Test audits and user reports on small inputs with hand-computed expected results."""

from __future__ import annotations

import pytest

from quayside.analytics import journeys
from quayside.analytics.activity import (
    cohort_retention,
    rolling_active_users,
    top_spenders,
)
from quayside.analytics.journeys import (
    conversion_funnel,
    event_transitions,
    purchase_reach,
)
from quayside.audits.landed import reconcile
from quayside.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS
from quayside.operators.codecs import JSON
from quayside.schemas import LANDED_SCHEMA, MESSAGE_SCHEMA
from quayside.storage import materialize
from tests.samples import (
    MIDNIGHT_MS,
    Event,
    as_json,
    make_df,
    make_landed_df,
    make_landed_row,
    make_consecutive_messages,
)
from tests.shuffles import get_shuffled_columns, count_shuffled_rows

FUNNEL_STEPS = ("view", "click", "add_to_cart", "purchase")


def make_user_events(user: str, labels, delays) -> list[Event]:
    return [
        Event(user, label, ts=MIDNIGHT_MS + delay)
        for label, delay in zip(labels, delays)
    ]


def test_reconciliation_assigns_each_message_to_one_category(spark):
    rows = [make_landed_row(offset) for offset in (0, 0, 1, 2)] + [
        make_landed_row(4, Event(amount=None))
    ]
    retained = make_consecutive_messages(
        [as_json(Event())] * 6, first=2
    ) + make_consecutive_messages([None], partition=1)
    report_df = reconcile(
        make_df(spark, LANDED_SCHEMA, rows),
        make_df(spark, MESSAGE_SCHEMA, retained),
        JSON,
    )

    columns = (
        "partition",
        "matched",
        "differing",
        "lost",
        "pending",
        "expired",
        "surplus_rows",
    )
    actual = sorted(report_df.select(*columns).collect())
    assert actual == [(0, 1, 1, 1, 3, 2, 1), (1, 0, 0, 0, 1, 0, 0)]


def test_funnel_requires_strictly_ordered_steps_on_same_day(spark):
    events = [
        *make_user_events("quick", FUNNEL_STEPS, range(4)),
        *make_user_events("slow", FUNNEL_STEPS, range(0, 4 * HOUR_MS, HOUR_MS)),
        *make_user_events("tied", FUNNEL_STEPS, (0, 1, 1, 2)),
        *make_user_events("backwards", FUNNEL_STEPS, (3, 2, 1, 0)),
        *make_user_events("overnight", FUNNEL_STEPS, (-1, 0, 1, 2)),
    ]
    daily_counts = sorted(conversion_funnel(make_landed_df(spark, events)).collect())
    assert [row[1:] for row in daily_counts] == [(1, 0, 0, 0), (4, 3, 2, 2)]


def test_blocking_step_removes_downstream_purchases(spark):
    events = [
        *make_user_events("a", ["view", "click", "purchase"], range(3)),
        *make_user_events("b", ["view", "click"], range(2)),
        *make_user_events("c", ["view", "purchase"], (0, 30 * MINUTE_MS)),
        *make_user_events("d", ["view", "purchase"], (0, 30 * MINUTE_MS + 1)),
    ]
    rows = purchase_reach(make_landed_df(spark, events)).collect()
    assert {row[:2]: row.probability for row in rows} == pytest.approx(
        {
            ("view", "none"): 0.5,
            ("view", "click"): 0.25,
            ("click", "none"): 0.5,
            ("click", "view"): 0.5,
        }
    )


def test_single_event_type_has_zero_purchase_probability(spark):
    assert purchase_reach(make_landed_df(spark, [Event()] * 3)).collect() == [
        ("click", "none", 3, 0.0)
    ]


def test_cohort_is_week_of_first_event_starting_monday(spark):
    events = [
        *make_user_events("a", FUNNEL_STEPS, (-1, 0)),
        *make_user_events("b", FUNNEL_STEPS, (-WEEK_MS, WEEK_MS)),
    ]
    cohorts = sorted(
        cohort_retention(make_landed_df(spark, [*events, Event("c")])).collect()
    )
    assert [(row.cohort_week.day, *row[1:]) for row in cohorts] == [
        (3, 0, 2, 2, 1.0),
        (3, 1, 2, 1, 0.5),
        (3, 2, 2, 1, 0.5),
        (10, 0, 1, 1, 1.0),
    ]


def test_active_user_windows_span_exactly_7_and_28_days(spark):
    events = [
        Event("once"),
        *make_user_events(
            "often", FUNNEL_STEPS, (day * DAY_MS for day in (6, 7, 27, 28))
        ),
    ]
    daily_counts = [
        row[1:]
        for row in sorted(rolling_active_users(make_landed_df(spark, events)).collect())
    ]
    assert daily_counts == [
        (1, 1, 1, 1),
        (1, 2, 2, 1),
        (1, 1, 2, 0),
        (1, 1, 2, 0),
        (1, 1, 1, 0),
    ]


def test_spenders_are_ranked_by_rounded_cents_and_then_by_name(spark):
    purchases = [
        ("b", 0.125),
        ("b", 0.125),
        ("B", 0.26),
        ("a", 0.3),
        ("a", -0.125),
        ("z", 2e9),
    ]
    events = [Event(user, "purchase", amount) for user, amount in purchases] + [
        Event("viewer")
    ]
    ranked = [
        row[1:] for row in sorted(top_spenders(make_landed_df(spark, events)).collect())
    ]
    assert ranked == [(1, "B", 1, 26), (2, "b", 2, 26), (3, "a", 2, 17)]


def test_transitions_span_hot_key_blocks_and_skip_invalid_and_duplicate_rows(spark):
    events = [
        *make_user_events("busy", ["view", "click"] * 100, range(0, HOUR_MS, 18_000)),
        *make_user_events(
            "calm", ["view", None, "click", "view"], (0, 1, 30 * MINUTE_MS, HOUR_MS + 1)
        ),
        *make_user_events(None, FUNNEL_STEPS, range(4)),
        Event("calm", "purchase", ts=None),
    ]
    rows = [make_landed_row(offset, event) for offset, event in enumerate(events)]
    rows += [
        rows[0],
        make_landed_row(1, Event("calm", "purchase"), written=MIDNIGHT_MS + 1),
    ]
    assert sorted(event_transitions(make_df(spark, LANDED_SCHEMA, rows)).collect()) == [
        ("click", "view", 99, 1.0, 18_000.0),
        ("view", "click", 101, 1.0, (100 * 18_000 + 30 * MINUTE_MS) / 101),
    ]


@pytest.mark.parametrize(
    ("busy_delays", "reads"),
    [([], 2.1), (range(0, 5 * MINUTE_MS, 1500), 3.1), ([0] * 200, 3.1)],
    ids=["no busy user", "busy user", "stuck clock"],
)
def test_transitions_limit_shuffled_rows_and_do_not_shuffle_block_column(
    spark, monkeypatch, busy_delays, reads
):
    shuffled_row_counts, shuffled_columns = [], []

    def materialize_spy(df, name):
        shuffled_columns.extend(get_shuffled_columns(df))
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df, name)

    monkeypatch.setattr(journeys, "materialize", materialize_spy)
    events = make_user_events("busy", ["view"] * len(busy_delays), busy_delays)
    events += [
        event
        for user in range(200)
        for event in make_user_events(str(user), FUNNEL_STEPS, range(4))
    ]
    event_transitions(make_landed_df(spark, events))
    assert sum(shuffled_row_counts) <= reads * len(events)
    assert not any("_block" in columns for columns in shuffled_columns)
