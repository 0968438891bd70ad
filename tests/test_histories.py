"""Visit histories, lasting changes, linkage and sketches against plain versions."""

import itertools
import random
import re
import unicodedata

import numpy as np
import pytest

from rxlake.operators import activity, nowcast, patterns, prescribing, prescribing_sql, runlog_sql, visiting_sql
from rxlake.plans import jobs
from rxlake.plans.context import JobContext
from rxlake.sources.lake import Lake
from tests.compare import assert_same, data_dir

CASES = [
    (jobs.physician_at_visit, visiting_sql.PHYSICIAN_AT_VISIT_SQL),
    (jobs.visit_campaigns, visiting_sql.VISIT_CAMPAIGNS_SQL),
    (jobs.visit_retention, visiting_sql.VISIT_RETENTION_SQL),
    (jobs.class_affinity, prescribing_sql.CLASS_AFFINITY_SQL),
    (jobs.run_concurrency, runlog_sql.RUN_CONCURRENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, lake_root, job, sql):
    source = data_dir("odd")
    assert_same(job(spark, source, lake_root), source, sql)


def plainly_cut(series, shortest=3, penalty=0.25):
    """The cheapest of all ways to cut a series, by trying each."""
    n, spread = len(series), lambda x: float(((x - x.mean()) ** 2).sum())
    whole, best = spread(series), []
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            ends = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(ends, ends[1:])):
                cost = sum(spread(series[a:b]) for a, b in zip(ends, ends[1:])) + k * penalty * whole
                best.append((cost, k, cuts))
    least = min(best)[0] * (1 + 1e-9)
    return list(min((k, cuts) for cost, k, cuts in best if cost <= least)[1]) if whole > 1e-12 else []


def test_series_are_cut_where_it_is_cheapest():
    draw = np.random.default_rng(1)
    rows = [np.repeat(draw.integers(0, 40, 4), 4) + draw.integers(0, 6, 16) for _ in range(60)]
    # Ties, a constant, a constant that has no exact binary form, and one odd month.
    rows += [np.array([0, 0, 0, 1, 1, 1, 0, 0, 0, 1, 1, 1, 0, 0, 0, 1]), np.full(16, 7), np.full(16, 0.1),
             np.eye(16)[5], np.repeat([1e9, 1e9 + 1], 8)]
    series = np.array(rows, float)
    found = patterns.cheapest_cuts(series, 3, 0.25)
    assert found == [plainly_cut(s) for s in series]
    assert any(len(c) > 1 for c in found)
    assert patterns.cheapest_cuts(series[:60] * 1024, 3, 0.25) == found[:60]


def test_volume_breaks_of_odd_rows(spark, lake_root):
    source = data_dir("odd")
    rx = JobContext.of(spark, source, lake_root).prescriptions()
    series = {}
    for row in rx.where("physician_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL").collect():
        at = (row.year - 2021) * 12 + row.month - 8
        if 0 <= at < 24:
            series.setdefault(row.physician_id, np.zeros(24))[at] += row.volume
    want = {}
    for who, own in series.items():
        (cuts,) = patterns.cheapest_cuts(own[None], 3, 0.25)
        ends = [0, *cuts, 24]
        for i, at in enumerate(cuts):
            month = f"{2021 + (at + 7) // 12}-{(at + 7) % 12 + 1:02d}-01"
            want[who, month] = (own[ends[i] : at].mean(), own[at : ends[i + 2]].mean())
    got = {(r.physician_id, str(r.break_month)): (r.level_before, r.level_after)
           for r in jobs.volume_breaks(spark, source, lake_root).collect()}
    assert got.keys() == want.keys() and len(want) > 5
    assert all(np.allclose(got[k], want[k]) for k in want)


def test_nowcast_beats_the_known_volumes_and_uses_the_past_only(spark, lake_root):
    source = data_dir("sf0.01")
    estimates = jobs.rx_nowcast(spark, source, lake_root)
    assert estimates.where("predicted_volume IS NULL OR predicted_volume < 0").isEmpty()
    errors = Lake(spark, lake_root).read("marts", "rx_nowcast_errors").first()
    assert errors.nowcast_error < errors.known_error, errors
    lines = spark.read.parquet(f"{source}/rx_deliveries.parquet")
    past = nowcast.rx_nowcast(prescribing.rx_restatement(lines.where("landed_at < '2023-03-01'")))
    rows = lambda df: sorted(map(str, df.where("known_month <= '2023-02-01'").collect()))
    assert rows(past) == rows(estimates) != []


def test_sketches_answer_spans_and_grow(spark, lake_root):
    source = data_dir("sf0.01")
    ctx = JobContext.of(spark, source, lake_root)
    reg, visits, rx = ctx.curated()
    got = {(r.specialty, r.first_month.month, r.last_month.month): r.physicians_approx
           for r in jobs.activity_sketches(spark, source, lake_root).collect()}
    facts = activity.physician_month_facts(visits, rx).where("year = 2023")
    active = {}
    for r in activity.specialty_pairs(reg).join(facts, "physician_id").collect():
        active.setdefault((r.specialty, r.month), set()).add(r.physician_id)
    for specialty in {s for s, _ in active}:
        for a in range(1, 13):
            for b in range(a, 13):
                exact = len(set().union(*[active.get((specialty, m), set()) for m in range(a, b + 1)]))
                assert abs(got.pop((specialty, a, b), 0) - exact) <= 0.05 * exact + 1
    assert got == {}
    old, new = (activity.activity_sketches(reg, visits.where(c), rx.where(c)) for c in ("month <= 6", "month > 6"))
    parts = activity.active_in_spans(activity.merge_sketches(old, new))
    whole = activity.active_in_spans(activity.activity_sketches(reg, visits, rx))
    assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))


def distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def test_linked_records_equal_those_of_all_pairs(spark, lake_root):
    source = data_dir("odd")
    rows = JobContext.of(spark, source, lake_root).registry().select(
        "tenant", "prof_id", "reg_no", "reg_state", "name").distinct().collect()
    squeeze = lambda t: re.sub(r"\s+", "", t or "")
    plain = lambda t: " ".join("".join(
        c for c in unicodedata.normalize("NFD", (t or "").lower()) if not unicodedata.combining(c)).split())
    people = [((r.tenant, r.prof_id), squeeze(r.reg_no).lstrip("0"), squeeze(r.reg_state).upper(), plain(r.name))
              for r in rows]
    group = list(range(len(people)))

    def top(i):
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    by = {}
    for i, (record, number, licence, _) in enumerate(people):
        for key in (("record", record), ("number", number)):
            by.setdefault(key, []).append(i)
    for key, some in by.items():
        for i, j in itertools.combinations(some, 2):
            a, b = people[i], people[j]
            same = key[0] == "record" or (a[2] and a[2] == b[2])
            if same or ((not a[2] or not b[2]) and a[3] and b[3] and distance(a[3], b[3]) <= 2):
                group[top(i)] = top(j)
    members = {}
    for i in range(len(people)):
        members.setdefault(top(i), []).append(people[i])
    want = set()
    for some in members.values():
        records = {p[0] for p in some}
        prof_id, tenant = min((p, t) for t, p in records)
        key = min((p[1] + p[2] for p in some if p[2]), default=None)
        want |= {(t, p, tenant, prof_id, len(records), key) for t, p in records}
    got = jobs.registry_linkage(spark, source, lake_root).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert max(r.records for r in got) > 2
