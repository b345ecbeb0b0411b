"""Reference SQL for the report jobs, run in DuckDB by the tests."""

from pyrocast.plans.detection_sql import DEDUPLICATE_DETECTIONS, FEATURES_CTE, PARSED_CTE

WEEKLY_DETECTION_COUNTS = "WITH " + PARSED_CTE + """
SELECT source_file, municipality, state, CAST(isoyear(observed_at) AS INTEGER) AS iso_year, week,
  count(*) AS detections, count(*) FILTER (WHERE late) AS late, count(*) FILTER (WHERE late) / count(*) AS late_share
FROM (SELECT *, CAST(ingested_at AS TIMESTAMP) - observed_at >= INTERVAL 48 HOURS AS late FROM keyed)
WHERE municipality IS NOT NULL AND state IS NOT NULL AND observed_at IS NOT NULL
GROUP BY ALL
"""

FIRE_SEASON_MONTHS = "WITH " + PARSED_CTE + """, scopes AS (
  SELECT 'country' AS scope, CAST(NULL AS VARCHAR) AS name, month FROM keyed
  UNION ALL SELECT 'state', state, month FROM keyed WHERE state IS NOT NULL
  UNION ALL SELECT 'biome', biome, month FROM keyed WHERE biome IS NOT NULL
), counts AS (
  SELECT scope, name, month, count(*) AS detections FROM scopes WHERE month IS NOT NULL GROUP BY ALL
)
SELECT *, detections / sum(detections) OVER (PARTITION BY scope, name) AS share,
  row_number() OVER (PARTITION BY scope, name ORDER BY detections DESC, month) AS position
FROM counts
"""

WEEKLY_FIRE_BULLETIN = "WITH " + PARSED_CTE + """, located AS (
  SELECT state, CAST(date_trunc('week', observed_at) AS DATE) AS monday FROM keyed
  WHERE state IS NOT NULL AND observed_at >= '2023-01-02' AND observed_at < '2025-12-29'
), mondays AS (
  SELECT CAST(unnest(generate_series(DATE '2023-01-02', DATE '2025-12-22', INTERVAL 7 DAYS)) AS DATE) AS monday
), states AS (
  SELECT DISTINCT state FROM located UNION ALL SELECT NULL
), counts AS (
  SELECT s.state, m.monday, CAST(isoyear(m.monday) AS INTEGER) AS iso_year, CAST(weekofyear(m.monday) AS INTEGER) AS week,
    (SELECT count(*) FROM located l WHERE l.monday = m.monday AND (s.state IS NULL OR l.state = s.state)) AS detections
  FROM states s CROSS JOIN mondays m
)
SELECT iso_year, week, state, detections, lag(detections) OVER (PARTITION BY state ORDER BY monday) AS previous_week,
  avg(detections) OVER earlier AS usual, detections - avg(detections) OVER earlier AS excess
FROM counts
WINDOW earlier AS (PARTITION BY state, week ORDER BY iso_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

SCENARIO_REQUEST_REPEATS = """
WITH gaps AS (
  SELECT *, coalesce(submitted_at - lag(submitted_at) OVER same <= INTERVAL 10 MINUTES, false) AS repeated FROM scenario_requests
  WINDOW same AS (PARTITION BY municipality, target_date, biome, precipitation, dry_days ORDER BY submitted_at, request_id)
)
SELECT request_id, repeated, last_value(CASE WHEN NOT repeated THEN request_id END IGNORE NULLS) OVER (
  PARTITION BY municipality, target_date, biome, precipitation, dry_days ORDER BY submitted_at, request_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_request_id
FROM gaps
"""

PLACE_NAME_RECONCILIATION = r"""
WITH names AS (
  SELECT municipality, 1 AS d, 0 AS r FROM hotspot_detections UNION ALL SELECT municipality, 0, 1 FROM scenario_requests
), counts AS (
  SELECT municipality, CAST(sum(d) AS BIGINT) AS detections, CAST(sum(r) AS BIGINT) AS requests,
    lower(regexp_replace(municipality, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS plain
  FROM names WHERE municipality IS NOT NULL GROUP BY municipality
)
SELECT municipality, first_value(CASE WHEN detections > 0 THEN municipality END) OVER (
  PARTITION BY plain ORDER BY detections DESC, municipality ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS standard,
  detections, requests
FROM counts
"""

_UNIQUE_CTE = PARSED_CTE.replace("FROM hotspot_detections", f"FROM ({DEDUPLICATE_DETECTIONS})")

FIRE_HOT_SPOTS = "WITH " + _UNIQUE_CTE + """, placed AS (
  SELECT year, floor(latitude * 2) / 2 AS cell_lat, floor(longitude * 2) / 2 AS cell_lon FROM keyed
  WHERE observed_at IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), grid AS (
  SELECT y.year, c.cell_lat, c.cell_lon, count(p.year) AS detections
  FROM (SELECT DISTINCT year FROM placed) y CROSS JOIN (SELECT DISTINCT cell_lat, cell_lon FROM placed) c
  LEFT JOIN placed p ON p.year = y.year AND p.cell_lat = c.cell_lat AND p.cell_lon = c.cell_lon GROUP BY ALL
), totals AS (
  SELECT year, CAST(count(*) AS DOUBLE) AS n, CAST(sum(detections) AS DOUBLE) AS t, CAST(sum(detections * detections) AS DOUBLE) AS q
  FROM grid GROUP BY year
), near AS (
  SELECT g.year, g.cell_lat, g.cell_lon, g.detections, CAST(count(*) AS DOUBLE) AS k, CAST(sum(o.detections) AS DOUBLE) AS a
  FROM grid g JOIN grid o ON g.year = o.year AND abs(g.cell_lat - o.cell_lat) <= 0.5 AND abs(g.cell_lon - o.cell_lon) <= 0.5
  GROUP BY ALL
), scored AS (
  SELECT year, cell_lat, cell_lon, detections, CASE WHEN n > 1 AND (n * q - t * t) * (n * k - k * k) > 0
    THEN (n * a - k * t) / sqrt((n * q - t * t) * (n * k - k * k) / (n - 1)) END AS z
  FROM near JOIN totals USING (year)
)
SELECT *, coalesce(z >= 1.96, false) AS hot FROM scored
"""

REQUEST_FIRE_CONTEXT = "WITH " + _UNIQUE_CTE + """, asked AS (
  SELECT request_id, municipality, CAST(submitted_at AS TIMESTAMP) AS asked FROM scenario_requests
), known AS (
  SELECT a.request_id, k.observed_at, k.satellite, k.observed_at > a.asked - INTERVAL 7 DAYS AS recent,
    CASE WHEN k.frp IS NULL OR isnan(k.frp) OR k.frp < 0 THEN 0 ELSE k.frp END AS frp
  FROM asked a JOIN keyed k ON a.municipality = k.municipality AND k.observed_at <= a.asked AND CAST(k.ingested_at AS TIMESTAMP) <= a.asked
)
SELECT a.request_id, count(*) FILTER (WHERE recent) AS detections, count(DISTINCT satellite) FILTER (WHERE recent) AS satellites,
  max(frp) FILTER (WHERE recent) AS frp_max, max(observed_at) AS last_fire
FROM asked a LEFT JOIN known USING (request_id) GROUP BY a.request_id
"""

FEATURE_DRIFT_REPORT = "WITH " + FEATURES_CTE + """, named AS (
  UNPIVOT (SELECT month, split, precipitation_total, CAST(dry_days_max AS DOUBLE) AS dry_days_max, latitude, longitude, label FROM features)
  ON precipitation_total, dry_days_max, latitude, longitude, label INTO NAME feature VALUE number
), given AS (
  SELECT month, split, feature, round(number, 6) AS number FROM named WHERE number IS NOT NULL AND NOT isnan(number)
), sizes AS (
  SELECT month, feature, count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows
  FROM (SELECT month, split, feature FROM given UNION ALL SELECT month, split, 'biome' FROM features WHERE biome IS NOT NULL) GROUP BY ALL
), apart AS (
  SELECT month, feature, max(abs(below_train / nullif(train_rows, 0) - below_test / nullif(test_rows, 0))) AS distance
  FROM (SELECT month, feature, number, count(*) FILTER (WHERE split = 'train') OVER upto AS below_train,
          count(*) FILTER (WHERE split = 'test') OVER upto AS below_test
        FROM given WINDOW upto AS (PARTITION BY month, feature ORDER BY number)) JOIN sizes USING (month, feature) GROUP BY ALL
  UNION ALL
  SELECT month, 'biome', sum(abs(a / nullif(train_rows, 0) - b / nullif(test_rows, 0))) / 2
  FROM (SELECT month, biome, count(*) FILTER (WHERE split = 'train') AS a, count(*) FILTER (WHERE split = 'test') AS b
        FROM features WHERE biome IS NOT NULL GROUP BY ALL) JOIN (SELECT * FROM sizes WHERE feature = 'biome') USING (month) GROUP BY month
)
SELECT CAST(m AS INTEGER) AS month, f AS feature, coalesce(train_rows, 0) AS train_rows, coalesce(test_rows, 0) AS test_rows, distance
FROM range(1, 13) months(m)
CROSS JOIN (SELECT unnest(['precipitation_total', 'dry_days_max', 'latitude', 'longitude', 'label', 'biome']) AS f)
LEFT JOIN sizes s ON s.month = m AND s.feature = f LEFT JOIN apart a ON a.month = m AND a.feature = f
"""
