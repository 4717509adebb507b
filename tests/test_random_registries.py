"""Random small registries against plain-Python versions of the rules.

Every registry here is generated and made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import row_multiset
from fixtures import PROVIDER_COLUMNS, provider_row, providers_frame, taxonomy_frame
from provider_analytics.operators import classifications as cls
from provider_analytics.operators import cohorts, lifecycle, practices
from provider_analytics.plans.headcount_queries import cohort_events
from provider_analytics.schema import ADDRESS_COLUMNS, TAXONOMY_SLOTS
from provider_analytics.sources.registry import load_taxonomy

TAXONOMY = [
    ("20A", "Internal Medicine"),
    ("20B", "Internal Medicine"),
    ("20C", "Family Medicine"),
    ("20D", None),
    ("20E", "Zeta"),
    ("20E", "Alpha"),
    ("103TA", "Psychologist"),
    ("39A", "Student"),
]
CODES = ["20A", "20B", "20C", "20D", "20E", "103TA", "39A"]
START, END = dt.date(2017, 3, 10), dt.date(2017, 3, 20)

slot_value = st.one_of(st.none(), st.just(""), st.sampled_from(CODES))
day = st.dates(dt.date(2017, 3, 1), dt.date(2017, 3, 25)).map(lambda d: f"{d.month}/{d.day}/{d.year}")
row = st.fixed_dictionaries(
    {
        "state": st.sampled_from(["CA", "NY", "TX", "FL", "Ca", None]),
        "line1": st.sampled_from(["1 A ST", "2 B ST", "1 A ST ", None]),
        "line2": st.sampled_from([None, "STE 1"]),
        "codes": st.dictionaries(st.sampled_from([1, 2, 3, 15]), slot_value, max_size=4),
        "enumerated": st.one_of(st.none(), st.just(""), day),
        "deactivated": st.one_of(st.none(), day),
        "reactivated": st.one_of(st.none(), day),
    }
)
registry = st.lists(row, min_size=1, max_size=25)


def _rows(drawn):
    return [dict(npi=str(i), **r) for i, r in enumerate(drawn)]


def _physician(r):
    return any((c or "").startswith("20") for c in r["codes"].values())


def _classes(r, lookup):
    seen = []
    for slot in range(1, 16):
        code = r["codes"].get(slot)
        if code is None or code == "":
            break
        name = lookup[code]
        if name not in seen:
            seen.append(name)
    return seen


def _parse(value):
    if value is None or value == "":
        return None
    m, d, y = (int(x) for x in re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", value).groups())
    return dt.date(y, m, d)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(registry)
def test_classification_counts_match_python(spark, drawn):
    rows = _rows(drawn)
    names = {}
    for code, name in TAXONOMY:
        names.setdefault(code, []).append(name)
    lookup = {code: max((n for n in ns if n is not None), default=None) for code, ns in names.items()}
    expected = Counter()
    for r in rows:
        if _physician(r):
            for name in _classes(r, lookup):
                expected[(r["state"], name)] += 1
    providers = providers_frame(spark, rows)
    physicians = cohorts.physicians(providers, columns=["npi", "state", *TAXONOMY_SLOTS])
    got = cls.classification_counts(physicians, load_taxonomy(taxonomy_frame(spark, TAXONOMY)))
    assert row_multiset(got.collect()) == Counter({(s, c, n): 1 for (s, c), n in expected.items()})


@SETTINGS
@given(registry)
def test_practice_sizes_match_python(spark, drawn):
    rows = _rows(drawn)
    expected = Counter()
    for r in rows:
        if _physician(r):
            full = dict(zip(PROVIDER_COLUMNS, provider_row(**r)))
            expected[tuple(full[c] for c in ADDRESS_COLUMNS)] += 1
    providers = providers_frame(spark, rows)
    got = practices.practice_sizes(cohorts.physicians(providers, columns=ADDRESS_COLUMNS))
    assert row_multiset(got.collect()) == Counter({(*k, n): 1 for k, n in expected.items()})


@SETTINGS
@given(registry)
def test_daily_headcount_matches_python(spark, drawn):
    rows = _rows(drawn)
    cohort = [r for r in rows if _physician(r) and r["state"] in ("FL", "TX", "CA", "NY")]
    events = []
    for r in cohort:
        for key, delta in (("enumerated", 1), ("deactivated", -1), ("reactivated", 1)):
            when = _parse(r[key])
            if when is not None:
                events.append((r["state"], when, delta))
    states = {s for s, when, _ in events if when <= END}
    expected = Counter()
    for s in states:
        for i in range((END - START).days + 1):
            d = START + dt.timedelta(days=i)
            expected[(s, d, sum(delta for st_, when, delta in events if st_ == s and when <= d))] += 1
    providers = providers_frame(spark, rows)
    got = lifecycle.daily_headcount(lifecycle.window_summary(cohort_events(providers), START, END), START)
    assert row_multiset(got.collect()) == expected
