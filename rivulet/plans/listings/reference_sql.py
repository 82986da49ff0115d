"""Plain SQL statements of what the listings jobs compute, used to test them.

They are written for an embedded SQL engine (DuckDB dialect) over the raw
inputs registered as views under their table names, independently of the
DataFrame code, and state each result directly: window de-duplication and
``lead`` for histories, range joins for the fact, ``COUNT(DISTINCT ...)``
and ``median`` for the marts.  Version ids (``scd_id``) are random-free
hashes in the jobs and are not reproduced here.
"""

from __future__ import annotations


def _history(source: str, key: str, attrs: list[str], updated_at: str, carry: list[str] = ()) -> str:
    order = ", ".join(f"{a} ASC NULLS LAST" for a in attrs)
    cols = ", ".join([key, *attrs, *carry])
    return f"""
    SELECT {cols},
           md5(concat_ws('|', CAST({key} AS VARCHAR), strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'))) AS scd_id,
           updated_at, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY {key} ORDER BY updated_at) AS valid_to
    FROM (SELECT {cols}, {updated_at} AS updated_at,
                 row_number() OVER (PARTITION BY {key}, {updated_at} ORDER BY {order}) AS rn
          FROM {source}) WHERE rn = 1"""


def _backdated(history: str, key: str, select: str) -> str:
    return f"""
    SELECT {select}, scd_id, updated_at,
           CASE WHEN CAST(valid_from AS DATE) = (SELECT min(CAST(valid_from AS DATE)) FROM {history})
                 AND valid_from = min(valid_from) OVER (PARTITION BY {key})
                THEN TIMESTAMP '1111-01-01 00:00:00' ELSE updated_at END AS valid_from,
           valid_to
    FROM {history}"""


HOST_ATTRS = ["host_name", "host_since", "host_is_superhost", "host_neighbourhood"]
PROPERTY_ATTRS = ["listing_neighbourhood", "property_type", "room_type", "accommodates"]
G02_ATTRS = ["median_age_persons", "median_mortgage_repay_monthly", "median_tot_prsnl_inc_weekly",
             "median_rent_weekly", "median_tot_fam_inc_weekly", "average_num_psns_per_bedroom",
             "median_tot_hhd_inc_weekly", "average_household_size"]
AGE_BANDS = ["age_0_4_yr_p", "age_5_14_yr_p", "age_15_19_yr_p", "age_20_24_yr_p", "age_25_34_yr_p",
             "age_35_44_yr_p", "age_45_54_yr_p", "age_55_64_yr_p", "age_65_74_yr_p", "age_75_84_yr_p",
             "age_85ov_p"]
STAGING = ["scraped_date", "listing_id", "host_id", "price", "has_availability", "availability_30",
           "number_of_reviews", "review_scores_rating", "review_scores_accuracy",
           "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
           "review_scores_value"]
_FLOATS = {"price", "availability_30", "number_of_reviews"} | {c for c in STAGING if c.startswith("review_")}

HOST_HISTORY_SQL = _history("listings", "host_id", HOST_ATTRS, "CAST(scraped_date AS TIMESTAMP)")
PROPERTY_HISTORY_SQL = _history("listings", "listing_id", PROPERTY_ATTRS, "CAST(scraped_date AS TIMESTAMP)")
_DATED_HISTORY = {
    "host_h": _history("listings_src", "host_id", HOST_ATTRS, "CAST(scraped_date AS TIMESTAMP)"),
    "property_h": _history("listings_src", "listing_id", PROPERTY_ATTRS, "CAST(scraped_date AS TIMESTAMP)"),
}
LGA_CODE_HISTORY_SQL = _history("nsw_lga_code", "lga_code", ["lga_name"], "ingestion_timestamp",
                                ["ingestion_timestamp"])
LGA_SUBURB_HISTORY_SQL = _history("nsw_lga_suburb", "suburb_name", ["lga_name"], "ingestion_timestamp",
                                  ["ingestion_timestamp"])
CENSUS_G02_HISTORY_SQL = _history("census_lga_g02", "lga_code_2016", G02_ATTRS, "ingestion_timestamp",
                                  ["ingestion_timestamp"])
CENSUS_G01_HISTORY_SQL = _history("census_lga_g01", "lga_code_2016", AGE_BANDS, "ingestion_timestamp")
CENSUS_G01_FULL_HISTORY_SQL = """
SELECT * EXCLUDE (rn, updated_at),
       md5(concat_ws('|', CAST(lga_code_2016 AS VARCHAR), strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'))) AS scd_id,
       updated_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY lga_code_2016 ORDER BY updated_at) AS valid_to
FROM (SELECT *, ingestion_timestamp AS updated_at,
             row_number() OVER (PARTITION BY lga_code_2016, ingestion_timestamp) AS rn
      FROM census_lga_g01) WHERE rn = 1"""

STAGING_SQL = "SELECT " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in _FLOATS else c for c in STAGING
) + " FROM listings"

# Histories, dimensions and the point-in-time fact as common table expressions
# over ``listings_src`` (all listings rows, or those ingested by a run time).
WAREHOUSE_CTES = f"""
host_h AS ({_DATED_HISTORY["host_h"]}),
property_h AS ({_DATED_HISTORY["property_h"]}),
lga_h AS ({LGA_CODE_HISTORY_SQL}),
suburb_h AS ({LGA_SUBURB_HISTORY_SQL}),
census1_h AS ({CENSUS_G01_HISTORY_SQL}),
census2_h AS ({CENSUS_G02_HISTORY_SQL}),
dim_host AS ({_backdated("host_h", "host_id",
    "host_id, host_name, CASE WHEN regexp_full_match(host_since, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN CAST(try_strptime(host_since, '%d/%m/%Y') AS DATE) END AS host_since, host_is_superhost, "
    "upper(trim(host_neighbourhood)) AS host_neighbourhood")}),
dim_property AS ({_backdated("property_h", "listing_id",
    "listing_id, upper(listing_neighbourhood) AS listing_neighbourhood_lga, property_type, room_type, accommodates")}),
dim_lga AS ({_backdated("lga_h", "lga_code", "lga_code, upper(lga_name) AS lga_name")}),
dim_suburb AS ({_backdated("suburb_h", "suburb_name", "suburb_name, lga_name")}),
dim_census_1 AS ({_backdated("census1_h", "lga_code_2016",
    "replace(lga_code_2016, 'LGA', '') AS lga_code, " + ", ".join(AGE_BANDS))}),
dim_census_2 AS ({_backdated("census2_h", "lga_code_2016",
    "replace(lga_code_2016, 'LGA', '') AS lga_code, median_age_persons, median_mortgage_repay_monthly")}),
staged AS ({STAGING_SQL.replace(" FROM listings", ", ingestion_timestamp AS _ingested FROM listings_src")}),
fact AS (
    SELECT s.*, h.host_is_superhost, h.host_neighbourhood, p.room_type, p.property_type, p.accommodates,
           p.listing_neighbourhood_lga, sb.lga_name AS host_neighbourhood_lga
    FROM staged s
    LEFT JOIN dim_host h ON s.host_id = h.host_id
         AND CAST(s.scraped_date AS TIMESTAMP) >= h.valid_from
         AND CAST(s.scraped_date AS TIMESTAMP) < COALESCE(h.valid_to, TIMESTAMP '9999-01-01')
    LEFT JOIN dim_property p ON s.listing_id = p.listing_id
         AND CAST(s.scraped_date AS TIMESTAMP) >= p.valid_from
         AND CAST(s.scraped_date AS TIMESTAMP) < COALESCE(p.valid_to, TIMESTAMP '9999-01-01')
    LEFT JOIN dim_suburb sb ON h.host_neighbourhood = sb.suburb_name
         AND CAST(s.scraped_date AS TIMESTAMP) >= sb.valid_from
         AND CAST(s.scraped_date AS TIMESTAMP) < COALESCE(sb.valid_to, TIMESTAMP '9999-01-01')
),
activity AS (
    SELECT *, COALESCE(has_availability = 't', false) AS active,
           CAST(date_trunc('month', scraped_date) AS DATE) AS month_year,
           CASE WHEN COALESCE(has_availability = 't', false) THEN 30 - availability_30 END AS stays
    FROM fact
)"""


def _with(body: str, rows: str | None = None) -> str:
    where = f" WHERE {rows}" if rows else ""
    return f"WITH listings_src AS (SELECT * FROM listings{where}),\n{WAREHOUSE_CTES}\n{body}"


def _kpi_sql(keys: list[str], global_median: bool = False, rows: str | None = None, facts: str = "true") -> str:
    k = ", ".join(keys)
    median = ("(SELECT median(price) FROM activity WHERE active)" if global_median
              else "median(CASE WHEN active THEN price END)")
    return _with(f"""
, g AS (
    SELECT {k}, month_year,
           count(DISTINCT CASE WHEN active THEN listing_id END) AS n_active,
           count(DISTINCT CASE WHEN NOT active THEN listing_id END) AS n_inactive,
           count(DISTINCT listing_id) AS n_listings,
           min(CASE WHEN active THEN price END) AS min_p, max(CASE WHEN active THEN price END) AS max_p,
           {median} AS med_p, avg(CASE WHEN active THEN price END) AS avg_p,
           count(DISTINCT host_id) AS n_hosts,
           count(DISTINCT CASE WHEN host_is_superhost = 't' THEN host_id END) AS n_super,
           avg(CASE WHEN active THEN review_scores_rating END) AS avg_rating,
           sum(stays) AS stays, sum(stays * price) AS revenue
    FROM activity WHERE {facts} GROUP BY {k}, month_year)
SELECT {k}, month_year,
       n_active * 100.0 / NULLIF(n_listings, 0) AS active_listing_rate,
       min_p AS min_active_listing_price, max_p AS max_active_listing_price,
       med_p AS median_active_listing_price, avg_p AS avg_active_listing_price,
       n_hosts AS distinct_host_count,
       n_super * 100.0 / NULLIF(n_hosts, 0) AS super_host_rate,
       avg_rating AS active_listing_avg_review_scores_rating,
       (n_active - lag(n_active) OVER w) * 100.0 / NULLIF(lag(n_active) OVER w, 0)
           AS active_listings_percentage_change,
       (n_inactive - lag(n_inactive) OVER w) * 100.0 / NULLIF(lag(n_inactive) OVER w, 0)
           AS inactive_listings_percentage_change,
       stays AS total_number_of_stays,
       revenue / NULLIF(n_active, 0) AS avg_estimated_revenue_per_active_listing
FROM g WINDOW w AS (PARTITION BY {k} ORDER BY month_year)""", rows)


DIM_HOST_SQL = _with("SELECT * FROM dim_host")
DIM_PROPERTY_SQL = _with("SELECT * FROM dim_property")
DIM_LGA_SQL = _with("SELECT * FROM dim_lga")
DIM_SUBURB_SQL = _with("SELECT * FROM dim_suburb")
DIM_CENSUS_AGE_SQL = _with("SELECT * FROM dim_census_1")
DIM_CENSUS_MEDIANS_SQL = _with("SELECT * FROM dim_census_2")
FACT_LISTINGS_SQL = _with("SELECT * EXCLUDE (_ingested) FROM fact")
# Target built from rows ingested before 2021-09-10, then the look-back
# dates 2021-09-08 .. 2021-09-11 refreshed from every row of those dates.
_AFTER_LOOKBACK_REFRESH = """scraped_date BETWEEN DATE '2021-09-08' AND DATE '2021-09-11'
   OR _ingested < TIMESTAMP '2021-09-10 00:00:00'"""
FACT_AFTER_LOOKBACK_REFRESH_SQL = _with(f"SELECT * EXCLUDE (_ingested) FROM fact WHERE {_AFTER_LOOKBACK_REFRESH}")
AREA_KPIS_AFTER_LOOKBACK_REFRESH_SQL = _kpi_sql(["listing_neighbourhood_lga"], facts=_AFTER_LOOKBACK_REFRESH)
# Daily runs at 20:30 with a three-day look-back keep exactly the rows that
# arrived by 20:30 three days after their scrape date.
FACT_AFTER_DAILY_RUNS_SQL = _with("""
SELECT * EXCLUDE (_ingested) FROM fact
WHERE _ingested <= CAST(scraped_date AS TIMESTAMP) + INTERVAL 3 DAY + INTERVAL 20 HOUR + INTERVAL 30 MINUTE""")
LISTING_AREA_KPIS_SQL = _kpi_sql(["listing_neighbourhood_lga"])
# The area mart of a warehouse run at 2022-02-13 20:30 (rows ingested by then).
DAILY_RUN_AREA_KPIS_SQL = _kpi_sql(["listing_neighbourhood_lga"], rows="ingestion_timestamp <= TIMESTAMP '2022-02-13 20:30:00'")
# A full run, then a daily run a day later that refreshes the facts of four dates.
NEXT_DAY_AREA_KPIS_SQL = _kpi_sql(["listing_neighbourhood_lga"], rows="""
    ingestion_timestamp <= TIMESTAMP '2022-02-08 20:30:00' OR ingestion_timestamp <= TIMESTAMP '2022-02-09 20:30:00'
    AND scraped_date BETWEEN DATE '2022-02-06' AND DATE '2022-02-09'""")
# First contents up to August, then a run that looks back 40 days and one that looks back 3.
FACT_AFTER_EVENING_RUN_SQL = _with("""
SELECT * EXCLUDE (_ingested) FROM fact WHERE CASE
    WHEN scraped_date BETWEEN DATE '2021-09-08' AND DATE '2021-09-11' THEN _ingested <= TIMESTAMP '2021-09-11 08:30:00'
    WHEN scraped_date BETWEEN DATE '2021-08-01' AND DATE '2021-09-07' THEN _ingested <= TIMESTAMP '2021-09-10 20:30:00'
    ELSE _ingested < TIMESTAMP '2021-09-01 00:00:00' END""")
# A version starts a new stretch when an attribute differs from the version before.
HOST_CHANGES_SQL = f"""
WITH attributes AS (SELECT *, {{'n': host_name, 's': host_since, 'h': host_is_superhost, 'a': host_neighbourhood}} AS attrs
    FROM ({HOST_HISTORY_SQL})),
marked AS (SELECT *, attrs IS DISTINCT FROM lag(attrs) OVER (PARTITION BY host_id ORDER BY valid_from) AS changed FROM attributes),
stretches AS (SELECT *, sum(changed::INT) OVER (PARTITION BY host_id ORDER BY valid_from) AS stretch FROM marked)
SELECT host_id, first(host_name) AS host_name, first(host_since) AS host_since, first(host_is_superhost) AS host_is_superhost,
    first(host_neighbourhood) AS host_neighbourhood, min(valid_from) AS valid_from,
    CASE WHEN bool_or(valid_to IS NULL) THEN NULL ELSE max(valid_to) END AS valid_to, count(*) AS version_count
FROM stretches GROUP BY host_id, stretch"""

PROPERTY_TYPE_KPIS_SQL = _kpi_sql(["property_type", "room_type", "accommodates"])
PROPERTY_TYPE_KPIS_GLOBAL_MEDIAN_SQL = _kpi_sql(["property_type", "room_type", "accommodates"], True)
HOST_AREA_REVENUE_SQL = _with("""
SELECT host_neighbourhood_lga, month_year, count(DISTINCT host_id) AS distinct_host_count,
       sum(stays * price) AS estimated_revenue,
       sum(stays * price) / NULLIF(count(DISTINCT host_id), 0) AS avg_estimated_revenue_per_host
FROM activity GROUP BY host_neighbourhood_lga, month_year""")

_AREA_REVENUE = """
, area AS (
    SELECT listing_neighbourhood_lga,
           NULLIF(sum(stays * price), 0) / NULLIF(count(DISTINCT CASE WHEN active THEN listing_id END), 0)
               AS estimated_revenue_per_active_listings
    FROM activity GROUP BY listing_neighbourhood_lga)"""

BEST_WORST_AREA_SQL = _with(_AREA_REVENUE + """
, ranked AS (SELECT *, rank() OVER (ORDER BY estimated_revenue_per_active_listings DESC NULLS FIRST) AS ranking
             FROM area)
SELECT r.listing_neighbourhood_lga, r.estimated_revenue_per_active_listings,
       (c.age_0_4_yr_p + c.age_5_14_yr_p + c.age_15_19_yr_p + c.age_20_24_yr_p + c.age_25_34_yr_p) * 100.0
         / NULLIF(c.age_0_4_yr_p + c.age_5_14_yr_p + c.age_15_19_yr_p + c.age_20_24_yr_p + c.age_25_34_yr_p
                  + c.age_35_44_yr_p + c.age_45_54_yr_p + c.age_55_64_yr_p + c.age_65_74_yr_p
                  + c.age_75_84_yr_p + c.age_85ov_p, 0) AS age_under_34_percent,
       m.median_age_persons, CAST(r.ranking AS INTEGER) AS ranking
FROM ranked r
LEFT JOIN (SELECT * FROM dim_lga WHERE valid_to IS NULL) l ON r.listing_neighbourhood_lga = l.lga_name
LEFT JOIN (SELECT * FROM dim_census_1 WHERE valid_to IS NULL) c ON l.lga_code = c.lga_code
LEFT JOIN (SELECT * FROM dim_census_2 WHERE valid_to IS NULL) m ON l.lga_code = m.lga_code
WHERE r.ranking IN (1, 29)""")

BEST_LISTING_TYPE_SQL = _with(_AREA_REVENUE + """
, top5 AS (SELECT listing_neighbourhood_lga FROM area
           ORDER BY estimated_revenue_per_active_listings DESC NULLS FIRST, listing_neighbourhood_lga ASC NULLS FIRST
           LIMIT 5)
, g AS (SELECT a.listing_neighbourhood_lga, property_type, room_type, accommodates, sum(stays) AS number_of_stays
        FROM activity a JOIN top5 t ON a.listing_neighbourhood_lga = t.listing_neighbourhood_lga
        GROUP BY ALL)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY listing_neighbourhood_lga ORDER BY number_of_stays DESC NULLS FIRST)
                 AS INTEGER) AS number_of_stays_ranking FROM g) WHERE number_of_stays_ranking = 1""")

HOST_LOCALITY_SQL = _with("""
, home AS (
    SELECT h.host_id, COALESCE(s.lga_name, 'OUTSIDE_NSW') AS home_lga
    FROM (SELECT * FROM dim_host WHERE valid_to IS NULL) h
    LEFT JOIN (SELECT * FROM dim_suburb WHERE valid_to IS NULL) s ON h.host_neighbourhood = s.suburb_name)
, per_host AS (
    SELECT f.host_id,
           CASE WHEN count(DISTINCT f.listing_id) > 1 THEN 'multiple' ELSE 'one' END AS number_of_listings_of_host,
           CASE WHEN max(CASE WHEN f.listing_neighbourhood_lga = COALESCE(h.home_lga, 'OUTSIDE_NSW') THEN 1 ELSE 0 END) = 1
                THEN 'yes' ELSE 'no' END AS has_listing_in_neighbourhood
    FROM fact f LEFT JOIN home h ON f.host_id = h.host_id GROUP BY f.host_id)
SELECT number_of_listings_of_host, has_listing_in_neighbourhood,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY number_of_listings_of_host) AS percentage_of_host
FROM per_host GROUP BY 1, 2""")

MORTGAGE_COVER_SQL = _with("""
, single AS (SELECT host_id FROM fact GROUP BY host_id HAVING count(DISTINCT listing_id) = 1)
, units AS (
    SELECT a.host_id, l.lga_code, sum(a.stays * a.price) AS revenue
    FROM activity a JOIN single USING (host_id)
    LEFT JOIN (SELECT * FROM dim_lga WHERE valid_to IS NULL) l ON a.listing_neighbourhood_lga = l.lga_name
    GROUP BY a.host_id, l.lga_code)
, covered AS (
    SELECT u.revenue >= 12 * m.median_mortgage_repay_monthly AS c
    FROM units u LEFT JOIN (SELECT * FROM dim_census_2 WHERE valid_to IS NULL) m ON u.lga_code = m.lga_code)
SELECT CASE WHEN c THEN 'yes' ELSE 'no' END AS has_median_mortgage_repay_annualised_covered,
       count(*) * 100.0 / sum(count(*)) OVER () AS percent
FROM covered GROUP BY c""")

HOST_PORTFOLIO_SQL = """
SELECT host_id, count(DISTINCT listing_id) AS listing_count,
       CASE WHEN count(DISTINCT listing_id) > 1 THEN 'multiple' ELSE 'one' END AS number_of_listings_of_host,
       count(DISTINCT upper(listing_neighbourhood)) AS area_count,
       min(scraped_date) AS first_scraped_date, max(scraped_date) AS last_scraped_date,
       count(*) AS row_count
FROM listings GROUP BY host_id"""

NEGATIVE_LISTING_PRICE_SQL = """
SELECT listing_id, sum(price) AS total_price FROM listings GROUP BY listing_id HAVING sum(price) < 0"""

HOST_VERSION_REPEATS_SQL = _with("""
SELECT host_id, updated_at, count(*) AS n FROM dim_host GROUP BY ALL HAVING count(*) > 1""")
PROPERTY_VERSION_REPEATS_SQL = _with("""
SELECT listing_id, updated_at, count(*) AS n FROM dim_property GROUP BY ALL HAVING count(*) > 1""")
CURRENT_SUBURB_REPEATS_SQL = _with("""
SELECT suburb_name, count(*) AS n FROM dim_suburb WHERE valid_to IS NULL AND suburb_name IS NOT NULL
GROUP BY ALL HAVING count(*) > 1""")
CURRENT_LGA_REPEATS_SQL = _with("""
SELECT lga_code, count(*) AS n FROM dim_lga WHERE valid_to IS NULL AND lga_code IS NOT NULL
GROUP BY ALL HAVING count(*) > 1""")
FACT_ROWCOUNT_MISMATCH_SQL = _with("""
SELECT * FROM (SELECT (SELECT count(*) FROM fact) AS fact_count, (SELECT count(*) FROM staged) AS staging_count)
WHERE fact_count <> staging_count""")
FACT_PRICE_SUM_MISMATCH_SQL = _with("""
SELECT * FROM (SELECT (SELECT sum(price) FROM fact) AS fact_sum, (SELECT sum(price) FROM listings) AS raw_sum)
WHERE abs(fact_sum - raw_sum) > greatest(abs(fact_sum), abs(raw_sum)) * 1e-9""")
WAREHOUSE_DATA_TESTS_SQL = _with("""
, r AS (
  SELECT 'host_unique' AS test_name, (SELECT count(*) FROM (
      SELECT 1 FROM dim_host GROUP BY host_id, updated_at HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'property_unique', (SELECT count(*) FROM (
      SELECT 1 FROM dim_property GROUP BY listing_id, updated_at HAVING count(*) > 1))
  UNION ALL SELECT 'suburb_unique', (SELECT count(*) FROM (
      SELECT 1 FROM dim_suburb WHERE valid_to IS NULL AND suburb_name IS NOT NULL
      GROUP BY suburb_name HAVING count(*) > 1))
  UNION ALL SELECT 'lga_unique', (SELECT count(*) FROM (
      SELECT 1 FROM dim_lga WHERE valid_to IS NULL AND lga_code IS NOT NULL GROUP BY lga_code HAVING count(*) > 1))
  UNION ALL SELECT 'fact_rowcount', CASE WHEN (SELECT count(*) FROM fact) <> (SELECT count(*) FROM staged)
                                         THEN 1 ELSE 0 END
  UNION ALL SELECT 'fact_price_sum', CASE WHEN (SELECT sum(price) FROM fact) <> (SELECT sum(price) FROM listings)
                                          THEN 1 ELSE 0 END
  UNION ALL SELECT 'price_non_negative', (SELECT count(*) FROM (
      SELECT 1 FROM listings GROUP BY listing_id HAVING sum(price) < 0)))
SELECT test_name, violations, violations = 0 AS passed FROM r""")

REFINED_LISTINGS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in {
        "accommodates", "price", "availability_30", "number_of_reviews", "review_scores_rating",
        "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
        "review_scores_communication", "review_scores_value"}
    else ("TIMESTAMP '2022-02-15 00:00:00' AS ingestion_timestamp" if c == "ingestion_timestamp" else c)
    for c in ["listing_id", "scrape_id", "scraped_date", "host_id", "host_name", "host_since",
              "host_is_superhost", "host_neighbourhood", "listing_neighbourhood", "property_type",
              "room_type", "accommodates", "price", "has_availability", "availability_30",
              "number_of_reviews", "review_scores_rating", "review_scores_accuracy",
              "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
              "review_scores_value", "ingestion_timestamp"]) + " FROM listings"

LATEST_DELIVERY_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id, scraped_date
      ORDER BY ingestion_timestamp DESC NULLS LAST, price DESC NULLS LAST, availability_30 DESC NULLS LAST,
               scrape_id DESC NULLS LAST, host_id DESC NULLS LAST, host_name DESC NULLS LAST,
               host_since DESC NULLS LAST, host_is_superhost DESC NULLS LAST, host_neighbourhood DESC NULLS LAST,
               listing_neighbourhood DESC NULLS LAST, property_type DESC NULLS LAST, room_type DESC NULLS LAST,
               accommodates DESC NULLS LAST, has_availability DESC NULLS LAST, number_of_reviews DESC NULLS LAST,
               review_scores_rating DESC NULLS LAST, review_scores_accuracy DESC NULLS LAST,
               review_scores_cleanliness DESC NULLS LAST, review_scores_checkin DESC NULLS LAST,
               review_scores_communication DESC NULLS LAST, review_scores_value DESC NULLS LAST) AS rn
  FROM listings) WHERE rn = 1"""

LISTINGS_ROWS_SQL = "SELECT * FROM listings"

# The fact of a warehouse run at 2022-02-13 20:30 (rows ingested by then).
DAILY_RUN_FACT_SQL = _with("SELECT * EXCLUDE (_ingested) FROM fact", "ingestion_timestamp <= TIMESTAMP '2022-02-13 20:30:00'")

LISTING_PRICE_OUTLIERS_SQL = """
WITH r AS (SELECT listing_id, scraped_date, listing_neighbourhood,
                  CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
                  CAST(date_trunc('month', scraped_date) AS DATE) AS m FROM listings),
     med AS (SELECT listing_neighbourhood, m, median(price) AS area_month_median FROM r WHERE price > 0
             GROUP BY ALL),
     j AS (SELECT r.*, med.area_month_median, r.price / NULLIF(med.area_month_median, 0) AS ratio_to_median
           FROM r LEFT JOIN med ON r.listing_neighbourhood IS NOT DISTINCT FROM med.listing_neighbourhood
                                AND r.m = med.m)
SELECT listing_id, scraped_date, listing_neighbourhood, price, area_month_median, ratio_to_median,
       CASE WHEN price IS NULL THEN 'missing' WHEN price <= 0 THEN 'not_positive'
            WHEN ratio_to_median >= 10 THEN 'too_high' END AS reason
FROM j WHERE price IS NULL OR price <= 0 OR ratio_to_median >= 10"""


def _report(name: str, mart: str, keys: list[str]) -> str:
    columns = ["listing_neighbourhood_lga", "host_neighbourhood_lga", "property_type", "room_type", "accommodates"]
    order = ", ".join(f"{k} ASC NULLS LAST" for k in (*keys, "month_year"))
    return (f"SELECT '{name}' AS report, row_number() OVER (ORDER BY {order}) AS line_number, "
            + ", ".join(c if c in keys else f"NULL AS {c}" for c in columns) + f", month_year FROM ({mart})")


# Every daily report at 20:30 covers the rows that have arrived; it is restated where new ones join a group.
AREA_REPORT_RESTATEMENTS_SQL = """
WITH r AS (
    SELECT upper(listing_neighbourhood) AS area, CAST(date_trunc('month', scraped_date) AS DATE) AS month_year,
           CAST(ingestion_timestamp AS DATE)
               + CASE WHEN CAST(ingestion_timestamp AS TIME) > TIME '20:30:00' THEN 1 ELSE 0 END AS published_on,
           listing_id, host_id, COALESCE(has_availability = 't', false) AS active,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
           CASE WHEN isnan(availability_30) THEN NULL ELSE 30 - availability_30 END AS stays
    FROM listings),
reports AS (SELECT area, month_year, published_on, count(*) AS new_rows FROM r GROUP BY ALL)
SELECT p.area, p.month_year, p.published_on, any_value(p.new_rows) AS new_rows,
       count(DISTINCT listing_id) FILTER (active) * 100.0 / count(DISTINCT listing_id) AS active_listing_rate,
       median(price) FILTER (active) AS median_active_listing_price,
       count(DISTINCT host_id) AS distinct_host_count,
       sum(stays) FILTER (active) AS total_number_of_stays,
       sum(stays * price) FILTER (active) / NULLIF(count(DISTINCT listing_id) FILTER (active), 0)
           AS avg_estimated_revenue_per_active_listing
FROM reports p JOIN r ON r.area IS NOT DISTINCT FROM p.area AND r.month_year = p.month_year
     AND r.published_on <= p.published_on
GROUP BY p.area, p.month_year, p.published_on"""

SORTED_REPORTS_SQL = " UNION ALL ".join([
    _report("dm_listing_neighbourhood", LISTING_AREA_KPIS_SQL, ["listing_neighbourhood_lga"]),
    _report("dm_property_type", PROPERTY_TYPE_KPIS_SQL, ["property_type", "room_type", "accommodates"]),
    _report("dm_host_neighbourhood", HOST_AREA_REVENUE_SQL, ["host_neighbourhood_lga"]),
])
