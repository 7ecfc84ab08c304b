"""Property tests: rollups on generated edits agree with a brute-force version, however the input
is partitioned, and keep their invariants."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from editflow.operators import rollups
from editflow.operators.decode import with_event_time
from tests import brute_force as brute
from tests.helpers import assert_same_rows

BASE = 1704067200

edit = st.tuples(
    st.one_of(st.none(), st.integers(min_value=0, max_value=600)),
    st.sampled_from(["en", "de", None]),
    st.sampled_from(["A", "A_b", "A b", None]),
    st.sampled_from([True, False, None]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(edit, min_size=0, max_size=40), partitions=st.integers(min_value=1, max_value=5))
def test_rollups_match_brute_force_for_any_partitioning(spark, rows, partitions):
    frame = spark.createDataFrame(
        [(None if s is None else BASE + s, site, title, bot) for s, site, title, bot in rows],
        "timestamp long, server_name string, title string, bot boolean",
    ).repartition(partitions)
    edits = with_event_time(frame)
    python_edits = [{"timestamp": None if s is None else BASE + s, "server_name": site, "title": title, "bot": bot}
                    for s, site, title, bot in rows]
    sites = rollups.domain_rollup(edits).collect()
    pages = rollups.page_rollup(edits).collect()
    assert_same_rows(brute.site_rollup(python_edits), sites)
    assert_same_rows(brute.page_rollup(python_edits), pages)
    assert all(r["bot_edits"] + r["human_edits"] <= r["total_edits"] for r in sites)
    assert all(r["edit_count"] >= 2 for r in pages)
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(minutes=1) for r in sites)
