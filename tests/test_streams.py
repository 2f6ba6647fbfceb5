"""The report stream on small hand-built batches: empty results, late rows and replays."""

from __future__ import annotations

import os

import pytest
from builders import at, report

from seawake.operators.encounters import find_encounters

A, B = 219000001, 219000002


def test_pings_meet_their_neighbours_with_few_copies(spark):
    pings = spark.range(900).selectExpr(
        "200000000 + id AS mmsi", "timestamp_seconds(1639000000) AS ts", "54.9 + 0.0061 * (id div 30) AS lat",
        "14.0 + 0.0173 * (id % 30) AS lon", "10.0D AS sog", "45.0D * (id % 7) AS cog", "'' AS name")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = find_encounters(pings)
        found.collect()
        nodes, copies = [found._jdf.queryExecution().executedPlan()], []
        while nodes:
            node = nodes.pop()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName() == "Generate":
                copies.append(node.metrics().apply("numOutputRows").value())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert 900 <= max(copies) < 2.5 * 900
