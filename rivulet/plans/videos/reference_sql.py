"""Plain SQL statements of the trending-video jobs (DuckDB dialect), used to test them."""

from __future__ import annotations

_FIELDS = ("video_id, title, publishedat, channelid, channeltitle, categoryid, trending_date, view_count, "
           "likes, dislikes, comment_count, comments_disabled")
_COUNTRY = "regexp_extract(file_path, 'youtube-trending/([A-Z]{2})', 1)"
_KEYED = f"""
    SELECT *, NULLIF({_COUNTRY}, '') AS country,
           CAST(try_strptime(substr(trending_date, 1, 10), '%Y-%m-%d') AS DATE) AS tdate,
           TRY_CAST(view_count AS BIGINT) AS views
    FROM trending_videos"""

CATEGORY_ROWS_SQL = """
SELECT regexp_extract(regexp_extract(file_path, '[^/]*$'), '^([A-Z]{2})', 1) AS country,
       json_extract_string(item, '$.id') AS categoryid,
       json_extract_string(item, '$.snippet.title') AS category_title
FROM (SELECT file_path, unnest(json_extract(body, '$.items[*]')) AS item FROM video_categories)"""

TRENDING_WINDOW_SQL = f"""
SELECT {_FIELDS}, NULLIF({_COUNTRY}, '') AS country FROM trending_videos
WHERE CAST(try_strptime(substr(trending_date, 1, 10), '%Y-%m-%d') AS DATE)
      BETWEEN DATE '2024-03-15' - INTERVAL 7 DAY AND DATE '2024-03-15'"""

TRENDING_FINAL_SQL = f"""
WITH t AS ({TRENDING_WINDOW_SQL}), c AS ({CATEGORY_ROWS_SQL})
SELECT t.video_id, t.title, t.publishedat, t.channelid, t.channeltitle, t.categoryid, c.category_title,
       t.trending_date, TRY_CAST(t.view_count AS BIGINT) AS view_count, TRY_CAST(t.likes AS BIGINT) AS likes,
       TRY_CAST(t.dislikes AS BIGINT) AS dislikes, TRY_CAST(t.comment_count AS BIGINT) AS comment_count,
       TRY_CAST(t.comments_disabled AS BOOLEAN) AS comments_disabled, t.country
FROM t LEFT JOIN c ON COALESCE(t.country, '') = COALESCE(c.country, '')
                  AND COALESCE(t.categoryid, '') = COALESCE(c.categoryid, '')"""

LATEST_PER_VIDEO_SQL = f"""
SELECT country, video_id, tdate AS trending_date, title, channeltitle, views AS view_count, file_path
FROM (SELECT *, row_number() OVER (PARTITION BY country, video_id
                                   ORDER BY tdate DESC NULLS LAST, views DESC NULLS LAST, file_path DESC,
                                            title DESC NULLS LAST, channeltitle DESC NULLS LAST) AS rn
      FROM ({_KEYED})) WHERE rn = 1"""

TOP_VIDEOS_PER_DAY_SQL = f"""
WITH v AS (SELECT country, tdate, video_id, max(views) AS views FROM ({_KEYED})
           WHERE country IS NOT NULL AND tdate IS NOT NULL GROUP BY ALL HAVING max(views) IS NOT NULL)
SELECT * FROM (SELECT country, tdate AS trending_date, video_id, views,
                      CAST(rank() OVER (PARTITION BY country, tdate ORDER BY views DESC) AS INTEGER) AS view_rank
               FROM v) WHERE view_rank <= 10"""

CATEGORY_SHARE_SQL = f"""
WITH r AS (SELECT k.country, k.categoryid, c.category_title, k.video_id FROM ({_KEYED}) k
           LEFT JOIN ({CATEGORY_ROWS_SQL}) c ON COALESCE(k.country, '') = COALESCE(c.country, '')
                                             AND COALESCE(k.categoryid, '') = COALESCE(c.categoryid, '')),
     tot AS (SELECT country, count(DISTINCT video_id) AS total FROM r GROUP BY country)
SELECT r.country, r.categoryid, r.category_title, count(DISTINCT r.video_id) AS videos,
       count(DISTINCT r.video_id) * 100.0 / any_value(tot.total) AS share_percent
FROM r LEFT JOIN tot ON r.country IS NOT DISTINCT FROM tot.country
GROUP BY r.country, r.categoryid, r.category_title"""

CHART_RUNS_SQL = f"""
WITH d AS (SELECT country, video_id, tdate, max(views) AS views FROM ({_KEYED})
           WHERE country IS NOT NULL AND tdate IS NOT NULL GROUP BY ALL),
     n AS (SELECT *, tdate - CAST(row_number() OVER (PARTITION BY country, video_id ORDER BY tdate) AS INTEGER) AS run FROM d)
SELECT country, video_id, min(tdate) AS first_date, max(tdate) AS last_date, count(*) AS days, max(views) AS peak_views
FROM n GROUP BY country, video_id, run"""

VIDEO_DAYS_SQL = f"""
SELECT video_id, count(DISTINCT country) AS countries, count(DISTINCT tdate) AS trending_days,
       min(tdate) AS first_trending_date, max(tdate) AS last_trending_date, max(views) AS peak_views,
       count(*) AS records
FROM ({_KEYED}) GROUP BY video_id"""

TRENDING_RECORDS_SQL = f"SELECT file_path, {_FIELDS} FROM trending_videos"

TRENDING_RECORDS_WITH_COUNTRY_SQL = f"SELECT file_path, {_FIELDS}, NULLIF({_COUNTRY}, '') AS country FROM trending_videos"

# Records with a country landed under source=<CC>_youtube_trending_data at 2024-03-31 06:00.
LANDED_BY_COUNTRY_SQL = f"""
SELECT country || '_youtube_trending_data' AS source, '2024' AS year, '03' AS month, '31' AS day, '06' AS hour,
       {_FIELDS}
FROM (SELECT *, NULLIF({_COUNTRY}, '') AS country FROM trending_videos) WHERE country IS NOT NULL"""

# Daily runs from 1 January to 31 March 2024: a record stays if it had landed when its day was last replaced.
TRENDING_HISTORY_SQL = f"""
WITH dated AS (SELECT {_FIELDS}, country, tdate,
    try_cast(concat(regexp_extract(file_path, 'year=([0-9]+)', 1), '-', regexp_extract(file_path, 'month=([0-9]+)', 1), '-',
                    regexp_extract(file_path, 'day=([0-9]+)', 1)) AS DATE) AS landed FROM ({_KEYED})),
firsts AS (SELECT {_FIELDS}, country, tdate, min(landed) AS landed FROM dated WHERE landed IS NOT NULL GROUP BY ALL)
SELECT {_FIELDS}, country FROM firsts
WHERE tdate BETWEEN DATE '2023-12-25' AND DATE '2024-03-31' AND landed <= least(tdate + 7, DATE '2024-03-31')"""

TRENDING_DATA_TESTS_SQL = f"""
WITH i AS ({TRENDING_WINDOW_SQL}), f AS ({TRENDING_FINAL_SQL}), v AS (
SELECT 'row_count' AS test_name, ((SELECT count(*) FROM i) <> (SELECT count(*) FROM f))::BIGINT AS violations
UNION ALL SELECT 'record_unique', count(*) FROM (SELECT 1 FROM i GROUP BY country, video_id, substr(trending_date, 1, 10) HAVING count(*) > 1)
UNION ALL SELECT 'country_missing', count(*) FROM i WHERE country IS NULL
UNION ALL SELECT 'category_missing', count(*) FROM f WHERE category_title IS NULL
UNION ALL SELECT 'counter_unreadable', count(*) FROM i WHERE len(list_filter([view_count, likes, dislikes, comment_count],
    lambda c: c IS NOT NULL AND (NOT regexp_full_match(trim(c), '[+-]?[0-9]+') OR try_cast(trim(c) AS BIGINT) IS NULL))) > 0
UNION ALL SELECT 'flag_unreadable', count(*) FROM i WHERE lower(trim(comments_disabled)) NOT IN ('true', 'false'))
SELECT *, violations = 0 AS passed FROM v"""

# The documents' columns, taken by name.
CATEGORY_DOCUMENTS_SQL = "SELECT file_path, body->>'$.etag' AS etag, body->>'$.kind' AS kind FROM video_categories"

CATEGORY_ITEM_DETAILS_SQL = """
SELECT regexp_extract(regexp_extract(file_path, '[^/]*$'), '^([A-Z]{2})', 1) AS country,
       json_extract_string(item, '$.id') AS categoryid, json_extract_string(item, '$.snippet.title') AS category_title,
       CAST(json_extract_string(item, '$.snippet.assignable') AS BOOLEAN) AS assignable,
       json_extract_string(item, '$.snippet.channelId') AS channel_id
FROM (SELECT file_path, unnest(json_extract(body, '$.items[*]')) AS item FROM video_categories)"""

COUNTRY_SPREAD_SQL = f"""
WITH f AS (SELECT country, video_id, min(tdate) AS day FROM ({_KEYED}) WHERE country IS NOT NULL AND tdate IS NOT NULL GROUP BY ALL),
c AS (SELECT country, count(*) AS n FROM f GROUP BY country),
s AS (SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_videos, count(*) FILTER (a.day < b.day) AS a_first,
             count(*) FILTER (a.day > b.day) AS b_first, count(*) FILTER (a.day = b.day) AS same_day, median(b.day - a.day) AS median_lead_days
      FROM f a JOIN f b ON a.video_id = b.video_id AND a.country < b.country GROUP BY ALL)
SELECT a.country AS country_a, b.country AS country_b, coalesce(shared_videos, 0) AS shared_videos,
       coalesce(shared_videos, 0) * 100.0 / (a.n + b.n - coalesce(shared_videos, 0)) AS shared_percent,
       coalesce(a_first, 0) AS a_first, coalesce(b_first, 0) AS b_first, coalesce(same_day, 0) AS same_day, median_lead_days
FROM c a JOIN c b ON a.country < b.country LEFT JOIN s ON s.country_a = a.country AND s.country_b = b.country"""

RISING_WORDS_SQL = rf"""
WITH r AS (SELECT country, CAST(date_trunc('week', tdate) AS DATE) AS week, video_id, title FROM ({_KEYED})
           WHERE country IS NOT NULL AND tdate IS NOT NULL),
t AS (SELECT country, week, count(DISTINCT video_id) AS total FROM r GROUP BY ALL),
w AS (SELECT country, week, word, count(DISTINCT video_id) AS videos
      FROM (SELECT country, week, video_id, lower(unnest(regexp_extract_all(title, '[\p{{L}}\p{{M}}\p{{Nd}}]+'))) AS word FROM r)
      WHERE regexp_matches(word, '[\p{{L}}\p{{Nd}}]') GROUP BY ALL),
g AS (SELECT w.*, t.total, p.total AS total_before, w.videos * p.total - coalesce(v.videos, 0) * t.total AS growth
      FROM w JOIN t USING (country, week) JOIN t p ON p.country = w.country AND p.week = w.week - 7
      LEFT JOIN w v ON v.country = w.country AND v.week = w.week - 7 AND v.word = w.word)
SELECT country, week, word, videos, videos * 100.0 / total AS share_percent, growth * 100.0 / (total * total_before) AS rise,
       CAST(rank() OVER (PARTITION BY country, week ORDER BY growth DESC) AS INTEGER) AS rise_rank
FROM g WHERE growth > 0 QUALIFY rise_rank <= 10"""
