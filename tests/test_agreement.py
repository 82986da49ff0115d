"""Jobs against their plain-SQL statements, on the smallest tables and on the odd-row copy."""

import os

import pytest
from rivulet.plans.listings import jobs as listings
from rivulet.plans.listings import reference_sql as lsql
from rivulet.plans.trips import jobs as trips
from rivulet.plans.trips import reference_sql as tsql
from rivulet.plans.videos import jobs as videos


def test_final_ids_are_unique_uuids(spark, data_root):
    df = videos.trending_final(spark, os.path.join(data_root, "sf0.001"))
    ids = [r.id for r in df.select("id").collect()]
    assert len(ids) == len(set(ids)) > 0
    assert all(len(i) == 36 and i[14] == "4" for i in ids)


def test_approx_counts_close_to_exact(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = {(r.country, r.trending_date): r for r in videos.trending_distinct_videos_approx(spark, data_dir).collect()}
    from compare import duck
    exact = duck(data_dir).execute("""
        SELECT NULLIF(regexp_extract(file_path, 'youtube-trending/([A-Z]{2})', 1), '') AS c,
               CAST(try_strptime(substr(trending_date, 1, 10), '%Y-%m-%d') AS DATE) AS d,
               count(*) AS n, count(DISTINCT video_id) AS v, count(DISTINCT channelid) AS ch
        FROM trending_videos GROUP BY ALL""").fetchall()
    assert len(exact) == len(approx)
    for c, d, n, v, ch in exact:
        a = approx[(c, d)]
        assert a.records == n
        for est, true in ((a.approx_videos, v), (a.approx_channels, ch)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def _rank_ok(value, values, q, tol):
    """``value`` occurs in the sorted ``values`` within ``tol`` ranks of rank ``q * n``."""
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == value]
    slack = max(1.0, tol * n)
    return positions and any(abs(p - q * n) <= slack for p in positions)


def test_duration_quantiles_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.PULocationID: r for r in trips.trip_duration_quantiles_approx(spark, data_dir).collect()}
    from compare import duck
    rows = duck(data_dir).execute(
        f"SELECT PULocationID, list(duration_minute) FROM ({tsql.CLEAN_YELLOW_TRIPS_SQL}) GROUP BY 1").fetchall()
    assert len(rows) == len(got)
    for zone, values in rows:
        r = got[zone]
        assert r.trips == len(values)
        assert _rank_ok(r.p50_duration_minute, values, 0.5, 0.01)
        assert _rank_ok(r.p90_duration_minute, values, 0.9, 0.01)


def test_approx_listing_mart_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {(r.listing_neighbourhood_lga, r.month_year): r
           for r in listings.mart_listing_neighbourhood_approx(spark, data_dir).collect()}
    from compare import duck
    rows = duck(data_dir).execute(lsql._with("""
        SELECT listing_neighbourhood_lga, month_year, count(DISTINCT listing_id),
               count(DISTINCT CASE WHEN active THEN listing_id END), count(DISTINCT host_id),
               list(price) FILTER (WHERE active AND price IS NOT NULL)
        FROM activity GROUP BY ALL""")).fetchall()
    assert len(rows) == len(got)
    for area, month, n_l, n_a, n_h, prices in rows:
        r = got[(area, month)]
        for est, true in ((r.approx_distinct_listings, n_l), (r.approx_distinct_active_listings, n_a),
                          (r.approx_distinct_hosts, n_h)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true
        if prices:
            assert _rank_ok(r.approx_median_active_price, prices, 0.5, 0.01)
        else:
            assert r.approx_median_active_price is None


@pytest.mark.parametrize("job,key", [(listings.dim_host, "host_id"), (listings.dim_property, "listing_id"),
                                     (listings.dim_suburb, "suburb_name")])
def test_dimension_versions_never_overlap(spark, data_root, job, key):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    dim = job(spark, os.path.join(data_root, "odd"))
    w = Window.partitionBy(key).orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    bad = dim.withColumn("_next", nxt).where(
        (F.col("_next").isNotNull() & (F.col("valid_to") != F.col("_next")))
        | (F.col("_next").isNull() & F.col("valid_to").isNotNull())
        | (F.col("valid_from") >= F.coalesce("valid_to", F.lit("9999-01-01").cast("timestamp_ntz"))))
    assert bad.count() == 0
    assert dim.where(F.col("valid_to").isNull()).groupBy(key).count().where("count > 1").count() == 0
