"""Property tests of versioned writes against plain Python models."""

from __future__ import annotations

import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapfeed.operators.snapshots import VersionedTable
from pyspark.sql import types as T

KAB = T.StructType(
    [T.StructField("k", T.StringType()), T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())]
)
keys = st.sampled_from(["x", "y", "z", "X", "x ", None])
vals = st.one_of(st.none(), st.integers(-3, 3))
texts = st.one_of(st.none(), st.sampled_from(["p", "q", "é", ""]))
rows = st.lists(st.tuples(keys, vals, texts), max_size=8)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _merge(base, updates):
    """Brute-force upsert: patch every base row with an equal non-NULL key, add the rest."""
    by_key = {u[0]: u for u in updates if u[0] is not None}
    out = []
    for r in base:
        u = by_key.get(r[0]) if r[0] is not None else None
        out.append(r if u is None else (r[0], u[1] if u[1] is not None else r[1], u[2] if u[2] is not None else r[2]))
    base_keys = {r[0] for r in base if r[0] is not None}
    out += [u for u in updates if u[0] is None or u[0] not in base_keys]
    return Counter(out)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(first=rows.filter(bool), added=rows.filter(bool), updates=rows)
def test_append_and_update_match_models(spark, first, added, updates):
    # One correction per non-NULL key, as a batch must hold.
    seen, unique = set(), []
    for u in updates:
        if u[0] is None or u[0] not in seen:
            unique.append(u)
            seen.add(u[0])
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="snapfeed-prop-") + "/t", KAB)
    table.write_new_version(spark.createDataFrame(first, KAB), "10")
    table.append(spark.createDataFrame(added, KAB), "20")
    assert _bag(table.read("10")) == Counter(first)
    assert _bag(table.read("20")) == Counter(first) + Counter(added)
    if unique:
        table.update(spark.createDataFrame(unique, KAB), "30", keys=["k"])
        assert _bag(table.read("30")) == _merge(first + added, unique)
        assert _bag(table.read("20")) == Counter(first) + Counter(added)
