"""Reports on generated observations against a direct row-by-row reading
of their definitions (plain Python)."""

from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from censusflow.plans import reports

COUNTRIES = ["A", "B", "C"]
CITIES = ["x", "y", None]
TYPES = ["City proper", "Urban agglomeration"]
SEXES = ["Male", "Female", "male"]

ROW = st.tuples(
    st.sampled_from(COUNTRIES), st.sampled_from(CITIES), st.sampled_from(TYPES), st.sampled_from(SEXES),
    st.one_of(st.none(), st.integers(2008, 2019)),
    st.one_of(st.none(), st.integers(2008, 2020)),
    st.one_of(st.none(), st.decimals(0, 2_000_000, places=2, allow_nan=False)),
)
SCHEMA = ("country string, city string, city_type string, sex string, year int, source_year int, "
          "value decimal(20,4)")


def trunc(d):
    return int(d)  # Decimal to int truncates toward zero


def newest(rows):
    """Rows of each (country, city, city_type) series' newest year (NULL years last)."""
    series = defaultdict(list)
    for r in rows:
        series[r[:3]].append(r)
    out = []
    for rs in series.values():
        years = [r[4] for r in rs if r[4] is not None]
        top = max(years) if years else None
        out += [r for r in rs if r[4] == top]
    return out


def country_totals(rows):
    sums = defaultdict(lambda: None)
    for r in newest(rows):
        if r[6] is not None:
            sums[r[0]] = (sums[r[0]] or 0) + r[6]
    return sorted((c, trunc(v)) for c, v in sums.items() if v is not None)


def add(a, b):
    """SQL SUM step: NULLs are skipped, all-NULL stays NULL."""
    if b is None:
        return a
    return b if a is None else a + b


def growth(rows, start, end):
    per = [r for r in rows if r[4] is not None and start <= r[4] <= end]
    series = defaultdict(list)
    for r in per:
        if r[6] is not None:  # a row without a readable value counts for neither side
            series[(r[0], r[1], r[2], r[3])].append(r)

    def order(r):
        return (r[4], (r[5] is not None, r[5] or 0), (r[6] is not None, r[6] or 0))

    from_t, to_t = {}, {}
    for key, rs in series.items():
        first = min(rs, key=order)[6]
        g = (key[0], key[3])
        from_t.setdefault(g, None)
        to_t.setdefault(g, None)
        for r in rs:
            last = max((q for q in rs if q[4] == r[4]), key=order)[6]
            from_t[g] = add(from_t[g], first)
            to_t[g] = add(to_t[g], None if last is None else trunc(last))
    out = {}
    for c in {g[0] for g in from_t}:
        pivot = {}
        for name, d in (("from", from_t), ("to", to_t)):
            for sex in ("Male", "Female"):
                total = None
                for (cc, s_), v in d.items():
                    if cc != c:
                        continue
                    v = trunc(v) if name == "from" and v is not None else v
                    total = add(total, v if s_ == sex else 0)
                pivot[(name, sex)] = total
        fm, ff, tm, tf = (pivot[("from", "Male")], pivot[("from", "Female")],
                          pivot[("to", "Male")], pivot[("to", "Female")])
        base = None if fm is None or ff is None else fm + ff
        obs = None if tm is None or tf is None else tm + tf
        out[c] = None if base in (None, 0) or obs is None else obs / base
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=40))
def test_country_totals_match_definition(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in reports.country_totals(df).collect()] == country_totals(rows)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=40))
def test_growth_ratios_match_definition(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.country: r.dynamics for r in reports.country_growth(df, 2010, 2017).collect()}
    want = growth(rows, 2010, 2017)
    assert set(got) == set(want)
    for c in got:
        if want[c] is None:
            assert got[c] is None
        else:
            assert abs(got[c] - float(want[c])) < 1e-9
