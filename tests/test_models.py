"""Tests for the ML jobs: holdout quality, data leakage and invalid input."""

from __future__ import annotations

import math
from collections import Counter
from random import Random
from statistics import fmean

import numpy as np
import pytest

from quayside.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS
from quayside.models.anomalies import rank_abnormal_users
from quayside.models.next_event import predict_next_events
from quayside.models.propensity import score_purchase_propensity
from quayside.models.segments import SHARE_COLUMNS, segment_users
from quayside.models.traffic import forecast_traffic
from quayside.plans import learning
from quayside.schemas import EVENT_LABELS, MESSAGE_SCHEMA
from tests.samples import (
    LONG_MAX,
    MIDNIGHT_MS,
    Event,
    make_df,
    make_landed_df,
    make_message,
    stored,
)

CUTOFF_MS = MIDNIGHT_MS
INVALID_EVENTS = [
    Event(None),
    Event("lost", ts=None),
    Event("lost", None, math.nan, LONG_MAX),
]


def area_under_roc(rows: list, column: str) -> float:
    positives, negatives = (
        np.sort([r[column] for r in rows if r.bought == b]) for b in (True, False)
    )
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def test_segmentation_recovers_synthetic_clusters(spark, folders):
    rng = Random(1)
    events = [*INVALID_EVENTS, *[Event("rare")] * 9, *[Event("rare", "Click")] * 5]
    for user_id in range(80):
        labels = [EVENT_LABELS[user_id % 4]] * 14 + rng.choices(EVENT_LABELS, k=6)
        events += [Event(str(user_id), label) for label in labels]
    rows = segment_users(make_landed_df(spark, events), folders.output).collect()

    assert sorted(int(row.user) for row in rows) == list(range(80))
    assert {row.segment for row in rows} == {0, 1, 2, 3}
    assert len({(int(row.user) % 4, row.segment) for row in rows}) == 4
    for segment, user_count, *centroid in stored(
        spark, folders.output, "segment", "users", *SHARE_COLUMNS
    ):
        shares = [row[2:-1] for row in rows if row.segment == segment]
        assert (user_count, *centroid) == pytest.approx(
            (len(shares), *np.mean(shares, axis=0))
        )


def test_segmentation_is_deterministic_with_fewer_distinct_points_than_clusters(
    spark, tmp_path
):
    def assign_segments(name: str, events: list[Event]) -> dict[str, int]:
        segments_df = segment_users(
            make_landed_df(spark, events), str(tmp_path / name), starts=2
        )
        return dict(segments_df.select("user", "segment").collect())

    events = [Event("a")] * 10 + [Event("b")] * 20 + [Event("c", "view")] * 10
    assignments = assign_segments("forwards", events)
    assert assignments == assign_segments("backwards", events[::-1])
    assert assignments["a"] == assignments["b"] != assignments["c"]


def test_propensity_auc_beats_past_purchases_baseline(spark, data_root):
    rows = learning.purchase_propensity(spark, str(data_root / "sf0.1")).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        area_under_roc(rows, "score") >= area_under_roc(rows, "past_purchases") + 0.02
    )


def test_propensity_does_not_leak_future_events(spark, tmp_path):
    rng = Random(2)
    past = [
        Event(
            str(rng.randrange(40)),
            rng.choice([*EVENT_LABELS, None]),
            1.0,
            CUTOFF_MS - age_ms,
        )
        for age_ms in rng.sample(range(1, 3 * WEEK_MS), 400)
    ]
    future = [
        Event("1", "purchase", ts=CUTOFF_MS),
        Event("2", "purchase", ts=CUTOFF_MS + WEEK_MS),
        Event("newcomer", "purchase", ts=CUTOFF_MS),
    ]
    before, after = (
        sorted(
            score_purchase_propensity(
                make_landed_df(spark, events), CUTOFF_MS, str(tmp_path / name)
            ).collect()
        )
        for name, events in (
            ("before", past),
            ("after", past + future + INVALID_EVENTS),
        )
    )
    assert {row.user: row.past_events for row in after} == Counter(
        event.user for event in past
    )
    assert [row.user for row in after if row.bought] == ["1"]
    assert [row.score for row in after] == pytest.approx(
        [row.score for row in before], abs=1e-9
    )


def test_next_event_model_uses_last_two_events_and_trains_before_cutoff(spark, folders):
    def make_sessions(labels: list[str], start_times: range) -> list[Event]:
        return [
            Event(labels[0], label, ts=start + step * 30 * MINUTE_MS)
            for start in start_times
            for step, label in enumerate(labels)
        ]

    train = range(CUTOFF_MS - WEEK_MS, CUTOFF_MS, 4 * HOUR_MS)
    holdout = range(CUTOFF_MS, CUTOFF_MS + 1)
    events = make_sessions(["view", "click", "purchase"], train) + make_sessions(
        ["login", "click", "view"], train
    )
    events += make_sessions(
        ["view", "click", "login"],
        range(CUTOFF_MS, CUTOFF_MS + 4 * WEEK_MS, 4 * HOUR_MS),
    )
    events += make_sessions(["login", "click", "view"], holdout) + make_sessions(
        ["add_to_cart", "view"], holdout
    )
    rows = predict_next_events(
        make_landed_df(spark, events + INVALID_EVENTS), CUTOFF_MS, folders.output
    ).collect()

    assert Counter(row[3:] for row in rows) == {
        ("view", "click", "click"): 168,
        ("click", "login", "purchase"): 168,
        ("login", "click", "click"): 1,
        ("click", "view", "view"): 1,
        ("add_to_cart", "view", "add_to_cart"): 1,
    }


def test_next_event_accuracy_is_close_to_first_order_oracle(spark, data_root):
    rows = learning.next_event_prediction(spark, str(data_root / "sf0.1")).collect()
    transitions = Counter((row.event, row.actual) for row in rows)
    oracle_hits = sum(
        max(transitions[event, label] for label in EVENT_LABELS)
        for event in EVENT_LABELS
    )
    assert (
        fmean(row.predicted == row.actual for row in rows)
        >= oracle_hits / len(rows) - 0.01
    )


def test_forecast_learns_daily_seasonality_without_leakage(spark):
    def run_forecast(messages: list[tuple[str, int]]) -> list:
        rows = [
            make_message(offset, None, topic=topic, sent=ts)
            for offset, (topic, ts) in enumerate(messages)
        ]
        return sorted(
            forecast_traffic(make_df(spark, MESSAGE_SCHEMA, rows), CUTOFF_MS).collect()
        )

    rng = Random(3)
    hours = range(CUTOFF_MS - 3 * WEEK_MS, CUTOFF_MS + WEEK_MS, HOUR_MS)
    counts = {
        hour: rng.randint(20, 30) * (hour % DAY_MS >= 8 * HOUR_MS) for hour in hours
    }
    messages = [
        ("shop", hour + n) for hour, count in counts.items() for n in range(count)
    ]
    rows = run_forecast([*messages, ("too new", CUTOFF_MS)])

    assert [(row.hour_start, row.actual) for row in rows] == list(counts.items())[-168:]
    baseline = fmean(counts.values())
    mae = fmean(abs(row.forecast - row.actual) for row in rows)
    assert mae < 0.5 * fmean(abs(baseline - row.actual) for row in rows)
    history_only_rows = run_forecast(
        [message for message in messages if message[1] < CUTOFF_MS]
    )
    assert [row.forecast for row in history_only_rows] == pytest.approx(
        [row.forecast for row in rows]
    )


def test_forecast_beats_previous_week_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    previous_week_df = learning.traffic_forecast(spark, data_dir, cutoff="2025-03-17")
    baselines = dict(previous_week_df.groupBy("topic").avg("actual").collect())
    rows = learning.traffic_forecast(spark, data_dir, cutoff="2025-03-24").collect()
    mae = fmean(abs(row.forecast - row.actual) for row in rows)
    assert mae <= 0.75 * fmean(abs(baselines[row.topic] - row.actual) for row in rows)


def test_forecast_uses_full_message_history(spark):
    old_messages = [
        make_message(n, b"", sent=CUTOFF_MS - 12 * WEEK_MS + n * HOUR_MS)
        for n in range(168)
    ]
    outlier = make_message(0, b"", topic="stray", sent=-1000 * WEEK_MS)
    rows = forecast_traffic(
        make_df(spark, MESSAGE_SCHEMA, [*old_messages, outlier]), CUTOFF_MS
    ).collect()
    weight = 0.8**11 / sum(0.8**weeks for weeks in range(12))
    assert [row.forecast for row in rows if row.topic == "shop"] == pytest.approx(
        [weight] * 168
    )
    assert len(rows) == 2 * 168


def test_segmentation_inertia_is_within_25_percent_of_best_random_restart(
    spark, data_root
):
    users = learning.user_segments(spark, str(data_root / "sf0.01")).toPandas()
    shares = users.filter(like="_share").to_numpy()
    rng = np.random.default_rng(0)

    def compute_centroids(segments: np.ndarray) -> np.ndarray:
        return np.array(
            [shares[segments == n].mean(axis=0) for n in np.unique(segments)]
        )

    def compute_inertia(segments: np.ndarray) -> float:
        return (
            (
                shares
                - compute_centroids(segments)[
                    np.unique(segments, return_inverse=True)[1]
                ]
            )
            ** 2
        ).sum()

    def run_kmeans() -> float:
        centroids = rng.choice(shares, 4, replace=False)
        for _ in range(30):
            segments = ((shares[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = compute_centroids(segments)
        return compute_inertia(segments)

    assert compute_inertia(users.segment.to_numpy()) <= 1.25 * min(
        run_kmeans() for _ in range(40)
    )


def test_injected_anomalous_users_rank_first(spark):
    rng, events = Random(4), list(INVALID_EVENTS)

    def add_events(user: str, delays: list[int], mean_amount: float = 10) -> None:
        for delay in delays:
            amount = mean_amount * rng.uniform(0.5, 1.5)
            events.append(
                Event(user, rng.choice(EVENT_LABELS), amount, CUTOFF_MS + delay)
            )

    for user_id in range(200):
        add_events(str(user_id), rng.sample(range(2 * HOUR_MS), rng.randint(5, 30)))
    add_events("robot", list(range(0, MINUTE_MS, 100)))
    add_events("whale", rng.sample(range(2 * HOUR_MS), 15), mean_amount=1e6)
    rows = rank_abnormal_users(make_landed_df(spark, events)).collect()

    top_anomalies = {row.user: row.main_trait for row in rows if row.rank <= 2}
    assert top_anomalies == {"robot": "mean_pace", "whale": "amount_level"}
    assert len(rows) == 202
    assert all(
        row.rank == 1 + sum(other.score > row.score for other in rows) for row in rows
    )
