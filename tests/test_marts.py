import datetime as dt

from rivulet.plans.listings.marts import kpi_mart, mart_host_neighbourhood
from rivulet.plans.listings.model import FACT_COLUMNS

FACT_SCHEMA = ", ".join(
    f"{c} {t}" for c, t in zip(FACT_COLUMNS, [
        "date", "bigint", "bigint", "double", "string", "double", "double", "double", "double", "double",
        "double", "double", "double", "string", "string", "string", "string", "double", "string", "string"]))


def fact_row(day, listing, host, price, avail="t", a30=10.0, area="A", superhost="f", rating=90.0):
    return (day, listing, host, price, avail, a30, 1.0, rating, 9.0, 9.0, 9.0, 9.0, 9.0,
            superhost, "H", "Entire", "House", 2.0, area, "HA")


def test_median_interpolates_and_ignores_null(spark):
    d = dt.date(2021, 3, 1)
    rows = [fact_row(d, i, i, p) for i, p in enumerate([1.0, 2.0, 3.0, 10.0, None])]
    m = kpi_mart(spark.createDataFrame(rows, FACT_SCHEMA), ["listing_neighbourhood_lga"]).collect()[0]
    assert m.median_active_listing_price == 2.5
    assert m.min_active_listing_price == 1.0 and m.max_active_listing_price == 10.0


def test_group_without_active_rows(spark):
    d = dt.date(2021, 3, 1)
    rows = [fact_row(d, 1, 1, 50.0, avail="f"), fact_row(d, 2, 1, 60.0, avail=None)]
    m = kpi_mart(spark.createDataFrame(rows, FACT_SCHEMA), ["listing_neighbourhood_lga"]).collect()[0]
    assert m.active_listing_rate == 0.0
    assert m.median_active_listing_price is None and m.total_number_of_stays is None
    assert m.avg_estimated_revenue_per_active_listing is None
    assert m.distinct_host_count == 1


def test_change_against_previous_present_month(spark):
    counts = {1: 2, 3: 3, 4: 0, 5: 4}
    rows = []
    for month, n in counts.items():
        day = dt.date(2021, month, 15)
        rows += [fact_row(day, i, i, 10.0) for i in range(n)]
        rows.append(fact_row(day, 99, 99, 10.0, avail="f"))
    m = kpi_mart(spark.createDataFrame(rows, FACT_SCHEMA), ["listing_neighbourhood_lga"])
    got = {r.month_year.month: r.active_listings_percentage_change for r in m.collect()}
    assert got == {1: None, 3: 50.0, 4: -100.0, 5: None}


def test_null_group_key_is_a_group(spark):
    d = dt.date(2021, 3, 1)
    rows = [fact_row(d, 1, 1, 10.0, area=None), fact_row(d, 2, 2, 20.0, area=None), fact_row(d, 3, 3, 5.0)]
    m = kpi_mart(spark.createDataFrame(rows, FACT_SCHEMA), ["listing_neighbourhood_lga"])
    by_area = {r.listing_neighbourhood_lga: r for r in m.collect()}
    assert by_area[None].distinct_host_count == 2 and by_area["A"].distinct_host_count == 1


def test_host_area_revenue_counts_inactive_hosts(spark):
    d = dt.date(2021, 3, 1)
    rows = [fact_row(d, 1, 1, 10.0, a30=20.0), fact_row(d, 2, 2, 10.0, avail="f")]
    r = mart_host_neighbourhood(spark.createDataFrame(rows, FACT_SCHEMA)).collect()[0]
    assert r.distinct_host_count == 2 and r.estimated_revenue == 100.0
    assert r.avg_estimated_revenue_per_host == 50.0


def _dim(spark, rows, schema):
    return spark.createDataFrame(rows, schema + ", scd_id string, updated_at timestamp_ntz, "
                                 "valid_from timestamp_ntz, valid_to timestamp_ntz")


def test_tied_listing_types_both_reported(spark):
    from rivulet.plans.listings.analyses import best_listing_type
    d = dt.date(2021, 3, 1)
    rows = [fact_row(d, 1, 1, 100.0, a30=10.0), fact_row(d, 2, 2, 100.0, a30=10.0)]
    rows = [r[:16] + (("House",) if i == 0 else ("Unit",)) + r[17:] for i, r in enumerate(rows)]
    got = best_listing_type(spark.createDataFrame(rows, FACT_SCHEMA)).collect()
    assert sorted(r.property_type for r in got) == ["House", "Unit"]
    assert {r.number_of_stays_ranking for r in got} == {1}


def test_mortgage_cover_yes_no_and_missing_census(spark):
    from rivulet.plans.listings.analyses import mortgage_cover
    d = dt.date(2021, 3, 1)
    # made-up hosts: A earns 20 x 100 x 12 months, B earns little, C lives where no census row exists
    rows = []
    for month in range(1, 13):
        day = dt.date(2021, month, 1)
        rows += [fact_row(day, 1, 1, 100.0, a30=10.0, area="A"), fact_row(day, 2, 2, 1.0, a30=29.0, area="A"),
                 fact_row(day, 3, 3, 100.0, a30=10.0, area="C")]
    t = dt.datetime(2021, 1, 1)
    lga = _dim(spark, [("1", "A", "x", t, t, None), ("3", "C", "y", t, t, None)], "lga_code string, lga_name string")
    med = _dim(spark, [("1", 40.0, 1000.0, "z", t, t, None)],
               "lga_code string, median_age_persons double, median_mortgage_repay_monthly double")
    got = sorted((r.has_median_mortgage_repay_annualised_covered, round(r.percent, 6))
                 for r in mortgage_cover(spark.createDataFrame(rows, FACT_SCHEMA), lga, med).collect())
    third = round(100 / 3, 6)
    assert got == [("no", third), ("no", third), ("yes", third)]
