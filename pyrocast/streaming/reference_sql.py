"""Reference SQL for the streaming jobs' final tables.

A stream's final table must equal the batch result over the whole input,
so the batch statements apply unchanged; running totals get their own.
"""

from pyrocast.plans.detection_sql import DEDUPLICATE_DETECTIONS, PARSED_CTE, THRESHOLDS_CTE, WEEKLY_ROLLUP

STREAMING_DETECTION_DEDUP = DEDUPLICATE_DETECTIONS

STREAMING_WEEKLY_FACTS = WEEKLY_ROLLUP

WEEKLY_FACTS_UPSERT = WEEKLY_ROLLUP

DETECTION_RUNNING_TOTALS = "WITH " + PARSED_CTE + """
SELECT municipality, state, biome, month, CAST(count(*) AS BIGINT) AS detections,
  CAST(count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS BIGINT) AS located,
  sum(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS latitude_sum,
  sum(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS longitude_sum
FROM keyed GROUP BY municipality, state, biome, month
"""

# The first load time at which a group's running mean reaches the high tier.
STREAMING_FIRE_ALERTS = "WITH " + THRESHOLDS_CTE + """, loads AS (
  SELECT week, municipality, state, year, month, biome, ingested_at, count(*) AS n, sum(frp) AS frp
  FROM clean
  WHERE year = 2025 AND municipality IS NOT NULL AND state IS NOT NULL AND biome IS NOT NULL
  GROUP BY ALL
), running AS (
  SELECT * EXCLUDE (n, frp),
    sum(n) OVER before AS detections, sum(frp) OVER before / sum(n) OVER before AS frp_mean
  FROM loads
  WINDOW before AS (PARTITION BY week, municipality, state, year, month, biome ORDER BY ingested_at)
)
SELECT week, municipality, state, year, month, biome, ingested_at AS alerted_at,
  CAST(detections AS BIGINT) AS detections, frp_mean
FROM running, thresholds
WHERE frp_mean >= high * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY week, municipality, state, year, month, biome ORDER BY ingested_at) = 1
"""
