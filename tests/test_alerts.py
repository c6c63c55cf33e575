"""Alerts on metrics, against a plain pass over the values in time order."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pgfleet.operators.alerts import SERIES, AlertRule, alert_points, alerts_of_days, join_alerts

RULES = [AlertRule("load", fire=10, clear=5), AlertRule("locks", fire=1, clear=1)]
FEED = "instance_id string, snapshot_ts timestamp, stat_name string, stat_value bigint"


def one_pass(values: list, fire: int, clear: int) -> list:
    alerts, is_open = [], False
    for ts, value in values:
        if is_open and value < clear:
            alerts[-1][1], is_open = ts, False
        elif is_open:
            alerts[-1][2] = max(alerts[-1][2], value)
        elif value >= fire:
            alerts.append([ts, None, value])
            is_open = True
    return alerts


def test_alerts_from_daily_pieces(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 11, 2)
    rows, expected = [], set()
    for server in range(12):
        for name, fire, clear in RULES:
            values = [(start + dt.timedelta(hours=7 * i), rng.choice([0, 0, fire - 1, clear, fire, fire + i])) for i in range(30)]
            rows += [(f"s{server}", ts, name, v) for ts, v in values] + [(f"s{server}", start + dt.timedelta(hours=1), name, None)]
            rows += [(f"s{server}", ts, name, v - 20) for ts, v in values]  # a second replica of the same name
            expected |= {(f"s{server}", name, *alert) for alert in one_pass(values, fire, clear)}
    rng.shuffle(rows)
    rows.append(("s0", start, "other", 99))
    days = join_alerts(alert_points(spark.createDataFrame(rows, FEED), RULES), [*SERIES, "day"])
    assert {tuple(r) for r in alerts_of_days(days).collect()} == expected


def test_no_values_give_no_alerts(spark):
    days = join_alerts(alert_points(spark.createDataFrame([], FEED), RULES), [*SERIES, "day"])
    assert alerts_of_days(days).count() == 0


@pytest.mark.parametrize("rules", [[AlertRule("load", fire=1, clear=2)], [RULES[0], RULES[0]]])
def test_rules_that_contradict_are_refused(spark, rules):
    with pytest.raises(ValueError):
        alert_points(spark.createDataFrame([], FEED), rules)
