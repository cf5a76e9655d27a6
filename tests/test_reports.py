"""Report A and B on small made-up event tables, including the edge cases."""

from __future__ import annotations

from clickstats import schemas
from clickstats.operators import reports


def expand(counts, year=2022):
    """Event rows from {(teaser, country): (clicks, impressions)} (made-up counts)."""
    rows = []
    for (teaser, country), (clicks, impressions) in counts.items():
        for n in range(clicks):
            rows.append((n, teaser, "click", f"{year}-03-01 10:00:00", "mobile", country))
        for n in range(impressions):
            rows.append((n, teaser, "impression", f"{year}-06-01T10:00:00Z", "desktop", country))
    return rows


# Invented counts that reproduce the two report tables the original program printed.
PASTED_COUNTS = {
    (123, "FR"): (30, 150), (123, "DE"): (25, 147), (123, "US"): (15, 144),
    (456, "FR"): (17, 121), (456, "DE"): (27, 180), (456, "US"): (24, 141),
    (789, "FR"): (35, 184), (789, "DE"): (22, 134), (789, "US"): (27, 180),
}


def events(spark, rows):
    return spark.createDataFrame(rows, schemas.USER_EVENTS)


def test_reports_reproduce_printed_rows(spark):
    rows = expand(PASTED_COUNTS)
    rows += expand({(123, "FR"): (50, 1)}, year=2021) + expand({(456, "DE"): (9, 9)}, year=2023)
    df = events(spark, rows)
    a = [tuple(r) for r in reports.teaser_ctr(df).collect()]
    assert a == [(123, 70, 441, 0.16), (456, 68, 442, 0.15), (789, 84, 498, 0.17)]
    b = [tuple(r) for r in reports.country_ctr_gap(df).collect()]
    assert b == [
        (123, "FR", 0.2, "DE", 0.17, 17.65),
        (456, "DE", 0.15, "US", 0.17, -11.76),
        (789, "FR", 0.19, "US", 0.15, 26.67),
    ]


def test_report_edge_cases(spark):
    rows = expand({(1, "DE"): (29, 200), (1, "FR"): (1, 0)})  # half-up tie; clicks without impressions
    rows += expand({(2, "DE"): (5, 10)})  # one country only
    rows += expand({(None, "DE"): (1, 2), (None, "FR"): (1, 2)})  # null teaser
    rows += expand({(3, "DE"): (4, 10), (3, "AT"): (4, 10)})  # tie on clicks
    rows += expand({(4, "DE"): (4, 10), (4, "FR"): (0, 10)})  # second country CTR 0
    rows += [
        (1, 5, "click", "2022-12-31 23:30:00-02:00", "x", "DE"),  # 2023 in UTC
        (1, 5, "click", "01.03.2022 10:00", "x", "DE"),
        (1, 5, "click", "2022", "x", "DE"),
        (1, 5, "Click", "2022-05-01", "x", "DE"),
        (1, 5, "impression ", "2022-05-01 10:00", "x", "DE"),
        (1, 5, "click", None, "x", "DE"),
    ]
    df = events(spark, rows)
    a = {r["teaser_id"]: r for r in reports.teaser_ctr(df).collect()}
    assert a[1]["ctr"] == 0.15
    assert a[5]["clicks"] == 0 and a[5]["impressions"] == 0 and a[5]["ctr"] is None
    assert a[None]["clicks"] == 2
    per_country = {(r["teaser_id"], r["country"]): r for r in reports.teaser_country_ctr(df).collect()}
    assert per_country[(1, "FR")]["ctr"] is None
    b = {r["teaser_id"]: r for r in reports.country_ctr_gap(df).collect()}
    assert set(b) == {1, 3, 4}
    assert (b[3]["top_country_1"], b[3]["top_country_2"]) == ("AT", "DE")
    assert b[4]["ctr_diff"] is None and b[4]["ctr_country_2"] == 0.0
    assert b[1]["ctr_diff"] is None  # second country has no impressions


def test_filter_year_forms(spark):
    texts = [
        ("2022-03-01", True), ("2022-03-01 10:00", True), ("2022-03-01T10:00:00", True),
        ("2022-03-01 10:00:00.123Z", True), ("2022-03-01 10:00:00+02:00", True),
        ("2022-01-01 01:00:00+02:00", False), ("2022-12-31 23:30:00-02:00", False),
        ("2021-12-31 23:30:00-02:00", True), ("2022-03-01T10:00", False), ("2022-3-1", False),
        ("2022", False), ("01.03.2022 10:00", False), ("2022-02-30", False), (None, False),
        ("2022-03-01Z", True), ("2022-03-01 10:00+01:00", True),
    ]
    df = events(spark, [(i, 1, "click", t, "x", "DE") for i, (t, _) in enumerate(texts)])
    kept = {r["user_id"] for r in reports.filter_year(df).collect()}
    assert kept == {i for i, (_, ok) in enumerate(texts) if ok}


def test_event_counts_law(spark):
    rows = [(1, 1, t, "2020-01-01", "x", "DE") for t in ["click", "impression", "view", None, "Click"]]
    r = reports.event_counts(events(spark, rows)).collect()[0]
    assert (r["clicks"], r["impressions"], r["other_events"], r["events"]) == (1, 1, 3, 5)


def test_approx_reach_within_bound(spark):
    rows = [(u, 1, "impression", "2022-02-01", "x", "DE") for u in range(3000)]
    rows += [(u, 2, "click", "2022-02-01", "x", "DE") for u in range(10)]
    got = {r["teaser_id"]: r["reach"] for r in reports.approx_unique_users_per_teaser(events(spark, rows)).collect()}
    assert abs(got[1] - 3000) <= 150 and got[2] == 0.0
