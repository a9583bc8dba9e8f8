"""Duplicate resolution against a brute-force version on random small frames.

The frames are made up by the test: few distinct values, many NULLs, copies and
repeated keys, so every branch of the rule is exercised.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from canopy.operators.dedup import resolve_key_conflicts

small = st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0]))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.just(1)),
                          small, small), min_size=0, max_size=25)


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def brute_force(data):
    groups = {}
    for k, t, x, y in data:
        groups.setdefault((k, t), set()).add((x, y))
    kept = [key + next(iter(v)) for key, v in groups.items() if len(v) == 1]
    bad = [key for key, v in groups.items() if len(v) > 1]
    return sorted(kept, key=_order), sorted(bad, key=_order)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_resolution_matches_brute_force(spark, data):
    frame = spark.createDataFrame(data, "k string, t int, x double, y double")
    resolved, conflicts = resolve_key_conflicts(frame, ["k", "t"], ["x", "y"])
    got_kept = sorted((tuple(r) for r in resolved.collect()), key=_order)
    got_bad = sorted((tuple(r) for r in conflicts.collect()), key=_order)
    want_kept, want_bad = brute_force(data)
    assert got_kept == want_kept
    assert got_bad == want_bad
