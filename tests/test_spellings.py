"""Proposals for misspelt names against brute force, on rows made up for the tests."""

import math

import numpy as np

from canopy import jobs
from canopy.plans import spellings
from canopy.plans.facts import Panel
from tests.support import data_dir

UNITS = "country string, subnational1 string, subnational2 string"


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _expected(lost, known):
    found = []
    for unit in lost:
        near = [(_distance(", ".join(unit[1:]), ", ".join(k[1:])), k[0] != unit[0], k) for k in known]
        near = min((n for n in near if n[0] <= 2), default=(None, None, (None,) * 3))
        found.append((*unit, *near[2], near[0]))
    return sorted(found, key=str)


def test_every_unit_within_two_edits_is_considered(spark):
    known = [("A", "North", "Élan"), ("B", "North", "Élan"), ("A", "South", "Long name here"),
             ("A", "", ""), ("C", "x", "y"), ("A", "East", "aaaaaaaa"), ("A", "😀😀", "b")]
    asked = [("B", "North", "Elan"), ("A", "Nort", "Éla"), ("Z", "South", "ong name her"),
             ("A", "outh", "Long nme here"), ("A", "x", ""), ("A", "", "yz"), ("A", "East", "aaaaaa"),
             ("A", "Norther", "Élann"), ("A", "😀", "bc"), ("A", "S", "outhLong name here"), known[0]]
    lf = spark.createDataFrame(known * 2, UNITS)
    revisions = spark.createDataFrame([(*u, i // 2) for i, u in enumerate(asked * 2)],
                                      UNITS + ", revision_id long")
    got = spellings.recover_rejected(revisions, lf).drop("revisions").collect()
    assert sorted(map(tuple, got), key=str) == _expected(asked[:-1], known)


def test_recovered_units_of_a_delivery(spark):
    source = data_dir("sf0.01")
    panel = Panel(spark, source)
    rows = jobs.recover_rejected(spark, source).drop("revisions").collect()
    known = [tuple(r) for r in panel.lf.select("country", "subnational1", "subnational2")
             .distinct().collect()]
    assert rows and sorted(map(tuple, rows), key=str) == _expected([tuple(r)[:3] for r in rows], known)


def test_percentiles_of_any_span_stay_within_one_percent(spark):
    source = data_dir("sf0.01")
    panel = Panel(spark, source)
    rates = {}
    for r in panel.lf.where("threshold = 30 and loss_rate_pct is not null").select(
            "country", "year", "loss_rate_pct").collect():
        rates.setdefault(r[0], []).append((r[1], r[2]))
    rows = jobs.rate_percentiles_any_span(spark, source).collect()
    years = range(2001, 2025)
    assert {(r[0], r[1], r[2]) for r in rows} == {
        (c, a, b) for c, values in rates.items() for a in years for b in years if a <= b
        and any(a <= y <= b for y, _ in values)}
    assert len(rows) == len({tuple(r)[:3] for r in rows})
    for country, start, end, n, *found in rows:
        values = np.sort([v for y, v in rates[country] if start <= y <= end])
        assert n == len(values) and found == sorted(found)
        for q, v in zip((0.5, 0.9, 0.99), found):
            low, high = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            assert low <= high and low - 0.01 * n - 1 <= q * n <= high + 0.01 * n + 1
