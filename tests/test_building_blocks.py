"""The binned interval join and global positions against brute force."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotwise.operators.intervals import interval_join, token_set_join
from slotwise.operators.ordering import with_positions
from slotwise.operators.requesters import _keyed

# Times cluster on bin edges (multiples of 3600) to probe boundaries.
times = st.one_of(st.integers(0, 86399), st.sampled_from([0, 3599, 3600, 3601, 7200, 86399]))
rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), times, times), min_size=0, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=rows, right=rows)
def test_interval_join_equals_brute_force(spark, left, right):
    ldf = spark.createDataFrame([(i, k, s, e) for i, (k, s, e) in enumerate(left)],
                                "lid int, lkey string, ls int, le int")
    rdf = spark.createDataFrame([(i, k, s, e) for i, (k, s, e) in enumerate(right)],
                                "rid int, rkey string, rs int, re int")
    got = sorted(tuple(r) for r in interval_join(ldf, rdf, [("lkey", "rkey")], ("ls", "le"), ("rs", "re"))
                 .select("lid", "rid").collect())
    want = sorted((i, j) for i, (k1, s1, e1) in enumerate(left) for j, (k2, s2, e2) in enumerate(right)
                  if k1 == k2 and s1 < e2 and e1 > s2)
    assert got == want


token_sets = st.lists(st.sampled_from(["x", "y", "z"]), max_size=3, unique=True)
set_rows = st.lists(st.tuples(token_sets, times, times), min_size=0, max_size=15)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=set_rows, right=set_rows)
def test_token_set_join_equals_brute_force(spark, left, right):
    ldf = spark.createDataFrame([(i, 1, t, s, e) for i, (t, s, e) in enumerate(left)],
                                "lid int, ld int, lt array<string>, ls int, le int")
    rdf = spark.createDataFrame([(i, 1, t, s, e) for i, (t, s, e) in enumerate(right)],
                                "rid int, rd int, rt array<string>, rs int, re int")
    out = token_set_join(ldf, rdf, [("ld", "rd")], "lt", "rt", ("ls", "le"), ("rs", "re"))
    got = sorted(tuple(r) for r in out.select("lid", "rid", "wildcard").collect())
    want = sorted((i, j, not t1 or not t2)
                  for i, (t1, s1, e1) in enumerate(left) for j, (t2, s2, e2) in enumerate(right)
                  if s1 < e2 and e1 > s2 and (not t1 or not t2 or set(t1) & set(t2)))
    assert got == want


def test_positions_follow_order_with_nulls_and_ties(spark):
    data = [(i, (i * 7) % 5 if i % 4 else None) for i in range(200)]
    df = spark.createDataFrame(data, "id int, k int")
    got = with_positions(df, [F.col("k").asc_nulls_first(), F.col("id")], "pos", parts=6).collect()
    order = sorted(data, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[0]))
    assert sorted((r["pos"], r["id"]) for r in got) == [(p, r[0]) for p, r in enumerate(order)]


def test_names_are_cleaned_once_for_each_booking(spark):
    """Telling which bookings have a key takes none of the costly steps that make the keys."""
    rows = spark.createDataFrame([(1, "a@b.c", " Ann \t Lee", "ACME"), (2, None, "　", "x"), (3, "no", None, None)],
                                 "id long, email string, person_name string, company_name string")
    known = _keyed(rows, 0).where("known")
    assert known._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == 2
    assert [tuple(r) for r in known.collect()] == [(1, "a@b.c", "ann lee\nacme", True)]
