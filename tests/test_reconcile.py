"""Late batches against a plain replay of the batches in order of arrival; the rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplake.plans.reconcile import arrival_impact
from shoplake.specs import PRODUCTS

STAMPS = ["2026010100", "2026010101", "2026010102", "2026010103", "2026010104"]
BASE = "2026010101"
FEED = "product_id long, name string, category string, price double, stock_quantity int, event_type string, process_type string, ingestion_date string"
change = st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", None]), st.sampled_from(["INSERT", "DELETE"]), st.sampled_from(STAMPS))


def replay(changes, hours):
    """Counts of changed and stale keys for each late batch, one batch and key at a time."""
    state, newest, applied, out = {1: "a", 2: "b"}, {}, [], {}
    for stamp in sorted(hours, key=lambda s: (hours[s], s)):
        late = stamp < BASE or any(s > stamp for s in applied)
        changed = stale = 0
        for key in {k for k, _, _, s in changes if s == stamp}:
            mine = [(t, n) for k, n, t, s in changes if k == key and s == stamp]
            deletes = any(t == "DELETE" for t, _ in mine)
            after = "gone" if deletes else min((n for _, n in mine), key=lambda n: (n is None, n or ""))
            if after != state.get(key, "gone"):
                changed += 1
                stale += stamp < BASE or newest.get(key, "") > stamp
            state[key] = after
            newest[key] = max(newest.get(key, ""), stamp)
        applied.append(stamp)
        if late:
            out[stamp] = (changed, stale)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, max_size=12), st.lists(st.integers(1, 9), min_size=4, max_size=4))
def test_late_batches_match_a_replay(spark, changes, hours):
    arrived = dict(zip(STAMPS, hours))  # the last stamp has no arrival record
    feed = [(1, "a", None, None, None, None, "full_load", BASE), (2, "b", None, None, None, None, "full_load", BASE)]
    feed += [(k, n, None, None, None, t, "cdc", s) for k, n, t, s in changes]
    arrivals = [(s, dt.datetime(2026, 1, 1, h, 30, tzinfo=dt.timezone.utc)) for s, h in arrived.items()]
    found = arrival_impact(
        spark.createDataFrame(feed, FEED), spark.createDataFrame(arrivals, "ingestion_date string, arrived_at timestamp"), PRODUCTS
    )
    assert {r["ingestion_date"]: (r["changed_keys"], r["stale_keys"]) for r in found.collect()} == replay(changes, arrived)
