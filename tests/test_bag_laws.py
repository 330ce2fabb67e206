"""Bag laws on random small bags, NULLs and heavy repeats included."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripmart.operators.bags import apply_bag_changes, bag_changes, compare_bags, replicate

value = st.one_of(st.none(), st.integers(min_value=-2, max_value=2))
row = st.tuples(value, st.sampled_from(["a", "b", None]))
bag = st.lists(row, max_size=12)
SCHEMA = "x int, y string"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(before=bag, after=bag)
def test_before_plus_changes_is_after(spark, before, after):
    b = spark.createDataFrame(before, SCHEMA)
    a = spark.createDataFrame(after, SCHEMA)
    changes = bag_changes(b, a)
    got = Counter((r.x, r.y, r._change_type) for r in changes.collect())
    want = Counter()
    cb, ca = Counter(before), Counter(after)
    for key in set(cb) | set(ca):
        diff = ca[key] - cb[key]
        if diff:
            want[(*key, "insert" if diff > 0 else "delete")] = abs(diff)
    assert got == want
    assert compare_bags(apply_bag_changes(b, changes), a).first().equal


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(counts=st.lists(st.integers(min_value=0, max_value=9), max_size=6), chunk=st.integers(min_value=1, max_value=4))
def test_replicate_emits_exact_multiplicities(spark, counts, chunk):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(counts)], "k int, n long")
    got = Counter(r.k for r in replicate(df, "n", chunk_rows=chunk).collect())
    assert got == Counter({i: n for i, n in enumerate(counts) if n > 0})
