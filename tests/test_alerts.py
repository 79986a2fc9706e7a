"""Incidents of endpoints against a plain loop, on made-up requests."""

import datetime as dt
import random

import pytest

from batchmind.streaming import alerts


def expected_incidents(rows):
    found = []
    for endpoint in sorted({r[0] for r in rows}):
        log, current = sorted((r[2], r[1], r[3]) for r in rows if r[0] == endpoint), None
        for i, (at, number, failed) in enumerate(log):
            f = sum(x[2] for x in log[max(0, i - 19):i + 1])
            if current is None and f >= 5:
                current = [endpoint, number, at, None, 0, 0]
                found.append(current)
            if current is not None:
                current[4] += 1
                current[5] += failed
                if f <= 1:
                    current[3], current = at, None
    return sorted(map(tuple, found))


@pytest.mark.parametrize("block", [20, 37, 100_000])
def test_incidents(spark, monkeypatch, block):
    monkeypatch.setattr(alerts, "BLOCK", block)
    rng, rows = random.Random(block), []
    for i in range(1_500):
        endpoint = rng.choice(["a", "a", "b"])
        at = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rng.randrange(9_000))
        rows.append((endpoint, i, at, rng.random() < (0.5 if at.day % 3 == 0 else 0.02)))
    got = alerts.incidents(spark.createDataFrame(rows, alerts.OUTCOME)).collect()
    want = expected_incidents(rows)
    assert sorted(map(tuple, got)) == want and len(want) > 3
    assert alerts.incidents(spark.createDataFrame([], alerts.OUTCOME)).collect() == []
