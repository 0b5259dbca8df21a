"""Audit samples and unified state names against plain loops. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from centrewatch.operators.sampling import audit_sample
from centrewatch.operators.state_names import state_names

SCORED = "id long, state string, operator_id string, pincode long, date date, risk_score double"


def _chances(weights: list[float], n: int) -> list[float]:
    sure: set[int] = set()
    while True:
        rest = sum(w for i, w in enumerate(weights) if i not in sure)
        over = {i for i, w in enumerate(weights) if i not in sure and (n - len(sure)) * w >= rest}
        if not over:
            return [1.0 if i in sure else (n - len(sure)) * w / rest for i, w in enumerate(weights)]
        sure |= over


def test_chances_of_an_audit_sample_hold_over_many_draws(spark):
    # 400 states with the same facts are as good as 400 seeds.
    scores = [0.0] * 12 + [30.0] * 3 + [70.0, 100.0, 100.0]
    rows = [(s * 100 + i, f"s{s}", "OP", 1, dt.date(2025, 1, 1), x) for s in range(400) for i, x in enumerate(scores)]
    facts = spark.createDataFrame(rows + [(10**6 + i, "small", "OP", 1, None, 0.0) for i in range(4)], SCORED)
    drawn = audit_sample(facts, 5, seed=3).collect()
    assert set(Counter(r.state for r in drawn).items()) == {(f"s{s}", 5) for s in range(400)} | {("small", 4)}
    assert len({r.id for r in drawn}) == len(drawn)
    want = _chances([s + 1 for s in scores], 5)
    times = Counter(r.id % 100 for r in drawn if r.state != "small")
    for r in drawn:
        assert r.inclusion_probability == pytest.approx(1.0 if r.state == "small" else want[r.id % 100])
    assert all(abs(times[i] / 400 - p) < 0.1 for i, p in enumerate(want))
    again = audit_sample(facts.orderBy(F.desc("id")), 5, seed=3)
    assert {r.id for r in again.collect()} == {r.id for r in drawn} != {r.id for r in audit_sample(facts, 5, seed=4).collect()}


def test_spellings_of_a_state_share_a_name(spark):
    spellings = {"Maharashtra": 9, "MAHARASHTRA ": 2, "<Maharashtra>": 1, "Maharashtr": 1, "Maharrashtr": 1, "Goa": 3, "Gox": 1, "goa.": 3,
                 "Odissa 1": 1, "Odissa 2": 1, "Pondichéry": 1, "Pondichéry": 2, "": 1, "!": 1, "Assam": 1, "Assams": 1}
    groups = [["Maharashtra", "MAHARASHTRA ", "<Maharashtra>", "Maharashtr", "Maharrashtr"], ["Goa", "goa."], ["Gox"], ["Odissa 1"], ["Odissa 2"],
              ["Pondichéry", "Pondichéry"], ["", "!"], ["Assam"], ["Assams"]]
    ops = spark.createDataFrame([(s,) for s, n in spellings.items() for _ in range(n)], "state string")
    got = {r.spelling: (r.name, r.rows) for r in state_names(ops).collect()}
    assert got == {s: (g[0], spellings[s]) for g in groups for s in g}
    renamed = ops.replace({s: name for s, (name, _) in got.items()}, subset="state")
    assert all(r.spelling == r.name for r in state_names(renamed).collect())
