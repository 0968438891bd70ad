"""A hand-checkable case: six registry rows, a handful of visits and prescriptions.

Every expected number below was worked out by hand from the definitions; the
rows are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxlake.operators import growth, scoring
from rxlake.operators.curate import PRESCRIPTION_COLUMNS, REGISTRY_COLUMNS, VISIT_COLUMNS

D = dt.date


def registry_rows():
    base = dict(name="N", sex="F", specialty_2="S2", workplace="W", address="RUA X", street_no="1",
                address_extra="E", postal_code="01000000", district="D", city="C", state="SP",
                specialty_desc="d", category_code=1, category="A")
    rows = [
        ("11111", "SP", "T0", "CARDIO", "2023-08-24", 1, {}),
        ("22222", "RJ", "T0", "DERMA", "2023-08-14", 2, {"name": None, "postal_code": None}),
        ("22222", "RJ", "T1", "DERMA", "2023-08-04", 3, {}),
        ("3333333", "", "T0", "NEURO", "2023-08-19", 4, {}),
        ("44444", "SP", "T0", "CARDIO", "2020-01-01", 5, {}),
        ("55555", "SP", "T0", None, None, 6, {}),
    ]
    out = []
    for reg_no, reg_state, tenant, specialty, registered_on, prof_id, nulls in rows:
        r = dict(base, physician_id=reg_no + reg_state, reg_no=reg_no, reg_state=reg_state,
                 tenant=tenant, specialty=specialty, registered_on=registered_on, prof_id=prof_id)
        r.update(nulls)
        out.append(tuple(r[c] for c in REGISTRY_COLUMNS))
    return out


REGISTRY_SCHEMA = ("physician_id string, reg_no string, reg_state string, name string, sex string, "
                   "specialty string, specialty_2 string, workplace string, address string, "
                   "street_no string, address_extra string, postal_code string, district string, "
                   "city string, state string, prof_id bigint, specialty_desc string, "
                   "registered_on string, category_code int, category string, tenant string")


@pytest.fixture()
def curated(spark):
    registry = spark.createDataFrame(registry_rows(), REGISTRY_SCHEMA)
    visit_days = [("11111SP", D(2023, 1, 10)), ("11111SP", D(2023, 8, 14)), ("22222RJ", D(2023, 8, 4)),
                  ("3333333", D(2023, 8, 19)), ("55555SP", D(2023, 8, 24))]
    visits = spark.createDataFrame(
        [(p, p[:-2], p[-2:], d, 100 + i, 1, str(d), "IN_PERSON", "T0", d.year, d.month)
         for i, (p, d) in enumerate(visit_days)],
        "physician_id string, reg_no string, reg_state string, visit_date date, visit_id bigint, "
        "prof_id bigint, recorded_on string, visit_type string, tenant string, year int, month int",
    ).select(*VISIT_COLUMNS)
    rx_rows = [("11111SP", D(2023, 1, 15), 10.0), ("11111SP", D(2022, 1, 15), 5.0),
               ("22222RJ", D(2023, 1, 20), 30.0), ("3333333", D(2022, 1, 1), 25.0),
               ("44444SP", D(2023, 1, 5), 99.0), ("55555SP", D(2023, 1, 25), 20.0),
               ("55555SP", D(2022, 1, 25), 5.0)]
    rx = spark.createDataFrame(
        [(d, p, "C1", v, d.year, d.month) for p, d, v in rx_rows],
        "rx_date date, physician_id string, product_class string, volume double, year int, month int",
    ).select(*PRESCRIPTION_COLUMNS)
    return registry, visits, rx


def cells(df):
    return sorted(
        [tuple(r) for r in df.select("dimension", "month", "physicians_cur", "visits_cur", "volume_cur",
                                     "per_capita_cur", "share_cur", "physicians_prior", "visits_prior",
                                     "volume_prior", "per_capita_prior", "share_prior",
                                     "share_growth").collect()],
        key=lambda t: tuple((x is None, str(x)) for x in t))


def test_default_share_report_keeps_historical_quirks(curated):
    got = cells(growth.yoy_share(*curated, "specialty", 2023, 2022))
    expected = sorted([
        ("CARDIO", 1, 1, 2, 20.0, 20.0, 20.0, 1, 2, 10.0, 10.0, 100.0, -80.0),
        ("DERMA", 1, 1, 2, 60.0, 60.0, 60.0, None, None, None, None, None, None),
        (None, 1, 1, 1, 20.0, 20.0, 20.0, None, None, None, None, None, None),
        (None, None, None, None, None, None, None, 1, 1, 5.0, 5.0, 17.0, None),
        (None, None, None, None, None, None, None, 1, 1, 25.0, 25.0, 83.0, None),
    ], key=lambda t: tuple((x is None, str(x)) for x in t))
    assert got == expected


def test_own_year_totals_take_each_years_month(curated):
    got = growth.yoy_share(*curated, "specialty", 2023, 2022,
                           growth.ShareOptions(own_year_totals=True))
    prior_shares = sorted(r["share_prior"] for r in got.collect() if r["share_prior"] is not None)
    assert prior_shares == [13.0, 25.0, 63.0]
    cardio = [r for r in got.collect() if r["dimension"] == "CARDIO"][0]
    assert cardio["share_growth"] == -5.0


def test_aligned_periods_match_visits_to_their_month(curated):
    got = growth.yoy_share(*curated, "specialty", 2023, 2022, growth.ShareOptions(align_periods=True))
    assert [tuple(r) for r in got.collect()] == [
        ("CARDIO", 1, 1, 1, 10.0, 10.0, 100.0, None, None, None, None, None, None)]


def test_corrected_report_keeps_prior_keys_and_sums_to_100(curated):
    got = growth.yoy_share(*curated, "specialty", 2023, 2022, growth.CORRECTED).collect()
    assert {(r["dimension"], r["month"]) for r in got} == {("CARDIO", 1)}
    for year in ("cur", "prior"):
        total = sum(r[f"share_{year}"] for r in got if r[f"share_{year}"] is not None)
        assert total == pytest.approx(100.0) or total == 0


def test_default_score_mixes_recency_across_records(curated):
    got = scoring.physician_score(*curated, as_of="2023-08-24")
    rows = [(r["physician_id"], r["tenant"], r["rx_recency_score"], r["registry_recency_score"],
             r["visit_recency_score"], r["total_score"]) for r in got.collect()]
    expected = [
        ("3333333", "T0", 5.0, 0.75, 0.75, 94.5),
        ("22222RJ", "T1", 1.8, 3.0, 3.0, 87.0),
        ("22222RJ", "T1", 1.8, 1.5, 3.0, 82.5),
        ("11111SP", "T0", 1.8417, 0.0, 1.5, 75.7083),
        ("22222RJ", "T0", 1.8, 3.0, 3.0, 72.0),
        ("22222RJ", "T0", 1.8, 1.5, 3.0, 67.5),
        ("55555SP", "T0", 1.7583, None, 0.0, None),
    ]
    assert len(rows) == len(expected)
    for g, e in zip(rows, expected):
        assert g[:2] == e[:2]
        for a, b in zip(g[2:], e[2:]):
            assert (a is None and b is None) or a == pytest.approx(b, abs=1e-4)
    assert "44444SP" not in {r[0] for r in rows}


def test_per_record_score_keeps_own_recency(curated):
    got = scoring.physician_score(*curated, options=scoring.ScoreOptions(one_row_per_record=True))
    assert sorted(r["total_score"] or -1 for r in got.collect()) == pytest.approx(
        sorted([94.5, 87.0, 75.7083, 67.5, -1]), abs=1e-4)


def test_corrected_score_covers_everyone_and_never_is_null(curated):
    got = scoring.physician_score(*curated, options=scoring.CORRECTED).collect()
    assert len(got) == 6
    assert all(r["total_score"] is not None for r in got)
    newest = {r["physician_id"] + r["tenant"]: r["rx_recency_score"] for r in got}
    # The freshest prescription (2023-01-25) now scores highest.
    assert max(newest, key=newest.get) == "55555SPT0"


def test_preview_numbers_the_top_rows(curated):
    got = scoring.score_preview(scoring.physician_score(*curated), 3).collect()
    assert [r["rank"] for r in got] == [1, 2, 3]
    assert [r["total_score"] for r in got] == [94.5, 87.0, 82.5]


def test_shares_are_divided_before_scaling(spark):
    # 29 / 200 * 100 in doubles is 14.499999999999998, so it rounds to 14, not 15.
    df = spark.createDataFrame([(29.0, 200.0)], "v double, t double")
    from rxlake.functions.columns import ratio
    assert df.select(F.round(ratio("v", "t") * 100, 0)).first()[0] == 14.0
