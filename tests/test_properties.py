"""Check metrics against brute-force counts on generated tables with NULLs and repeats."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopmart.operators import quality
from shopmart.operators.profiling import profile

keys = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
texts = st.one_of(st.none(), st.sampled_from(["", " ", "a", "A", "a ", "\t", "é", "\u00a0", "\u3000", "\n"]))
rows = st.lists(st.tuples(keys, texts), max_size=25)


def _dups(values):
    counts = Counter(v for v in values if v is not None)
    return sum(1 for n in counts.values() if n > 1)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_metrics_match_brute_force(spark, data):
    df = spark.createDataFrame(data, "k long, s string")
    res = {
        r.check_name: r.value
        for r in quality.measure(
            df,
            [
                quality.row_count("t"),
                quality.missing("t", "k"),
                quality.missing("t", "s"),
                quality.duplicates("t", "k"),
                quality.duplicates("t", "s"),
                quality.duplicates("t", "k", "s"),
                quality.invalid("t", "s", ["a", ""]),
            ],
        ).collect()
    }
    ks = [k for k, _ in data]
    ss = [s for _, s in data]
    pairs = [(k, s) if k is not None and s is not None else None for k, s in data]
    assert res["row_count > 0"] == len(data)
    assert res["missing_count(k) = 0"] == ks.count(None)
    assert res["missing_count(s) = 0"] == ss.count(None)
    assert res["duplicate_count(k) = 0"] == _dups(ks)
    assert res["duplicate_count(s) = 0"] == _dups(ss)
    assert res["duplicate_count(k, s) = 0"] == _dups(pairs)
    assert res["invalid_count(s) = 0"] == sum(1 for s in ss if s is not None and s not in ("a", ""))
    prof = {r.column_name: r for r in profile(df, "t").collect()}
    assert prof["s"].distinct_count == len({s for s in ss if s is not None})
    assert prof["s"].blank_count == sum(1 for s in ss if s is not None and s.strip(" \t\u00a0") == "")
    assert prof["k"].blank_count is None


TIMES = ["2024-01-01 00:00:00", "2024-01-02 00:00:00", "2024-01-03 00:00:00"]
versions = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=1, max_value=3)),
        st.sampled_from(["pending", "shipped", None]),
        st.sampled_from(["5", "5.00", "6"]),
        st.sampled_from(TIMES),
        st.sampled_from(["a.csv", "b.csv"]),
        st.integers(min_value=0, max_value=2),
    ),
    max_size=12,
)


def _brute_current(rows):
    from decimal import Decimal

    by_key = {}
    for oid, status, amount, landed, source, _ in rows:
        if oid is not None:
            by_key.setdefault(oid, []).append((status, Decimal(amount), landed, source))
    out = {}
    for oid, vs in by_key.items():
        top = max((v[2], v[3]) for v in vs)
        cands = {(v[0], v[1]) for v in vs if (v[2], v[3]) == top}
        if len(cands) == 1:
            out[oid] = cands.pop()
    return out
