"""Next-port forecasts against a plain version of the model, and against always naming the usual port."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np

from seawake.learn.ports import next_port_forecast
from seawake.plans.detection import materialize

START = datetime(2021, 12, 1, tzinfo=timezone.utc)
SINCE = datetime(2021, 12, 25, tzinfo=timezone.utc)


def made_up_voyages(rng):
    """Ships on rounds of ports that they sometimes leave."""
    rounds, rows = [[1, 2, 3, 2], [1, 2, 4], [5, 1]], []
    for ship in range(12):
        ports, at = rounds[ship % 3], START + timedelta(hours=int(rng.integers(20)))
        calls = [ports[i % len(ports)] if rng.random() < 0.9 else int(rng.integers(1, 7)) for i in range(60)]
        for port, following in zip(calls, calls[1:]):
            arrived = at + timedelta(hours=int(rng.integers(5, 14)))
            rows.append((ship, port, at, following, arrived))
            at = arrived + timedelta(hours=2)
    return rows


def plain_forecasts(rows, longest):
    history, contexts = defaultdict(list), {}
    for ship, port, departed, *_ in sorted(rows, key=lambda r: (r[0], r[2])):
        history[ship].insert(0, port)
        contexts[ship, departed] = tuple(history[ship][:longest])
    followed = defaultdict(Counter)
    for ship, _, departed, to, arrived in rows:
        if arrived < SINCE:
            for n in range(len(contexts[ship, departed]) + 1):
                followed[contexts[ship, departed][:n]][to] += 1

    def chance(context, port):
        seen = followed[context]
        if not context:
            return seen[port] / seen.total()
        return (seen[port] + len(seen) * chance(context[:-1], port)) / (seen.total() + len(seen))

    def forecast(context):
        while context not in followed:
            context = context[:-1]
        return max(sorted(followed[()]), key=lambda port: round(chance(context, port), 12))

    return {(ship, departed): forecast(contexts[ship, departed]) for ship, _, departed, *_ in rows if departed >= SINCE}


def test_forecasts(spark):
    rows = made_up_voyages(np.random.default_rng(2))
    schema = "mmsi long, from_port_id long, departed_at timestamp, to_port_id long, arrived_at timestamp"
    table = spark.createDataFrame(rows, schema)
    found = next_port_forecast(table, SINCE, materialize).selectExpr("*", "unix_seconds(departed_at) AS at").collect()
    expected = plain_forecasts(rows, 3)
    assert {(r.mmsi, r.at): r.forecast_port_id for r in found} == {(s, int(d.timestamp())): p for (s, d), p in expected.items()}
    usual = Counter(r[3] for r in rows if r[4] < SINCE).most_common(1)[0][0]
    right = sum(r.forecast_port_id == r.to_port_id for r in found)
    assert len(found) > 80 and right > 1.5 * sum(r.to_port_id == usual for r in found)

    # What happens later changes no forecast.
    cut = SINCE + timedelta(days=2)
    early = next_port_forecast(table.where(f"unix_seconds(departed_at) < {int(cut.timestamp())}"), SINCE, materialize)
    forecasts = {(r.mmsi, r.at): r.forecast_port_id for r in found}
    assert all(forecasts[r.mmsi, r.at] == r.forecast_port_id
               for r in early.selectExpr("*", "unix_seconds(departed_at) AS at").collect())

    unlearned = next_port_forecast(table.where(f"unix_seconds(departed_at) >= {int(SINCE.timestamp())}"), SINCE, materialize)
    assert {r.forecast_port_id for r in unlearned.collect()} == {None}
    assert next_port_forecast(table.limit(0), SINCE, materialize).count() == 0
