"""Reference SQL for the detection jobs, in a dialect DuckDB and Spark share.

Each constant states, as plain SQL over the ``hotspot_detections`` table,
what the job of the same name returns; tests run it in DuckDB and compare.
"""

# Detections with the parsed pass time and calendar keys.
PARSED_CTE = """parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(pass_time,
           '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN try_strptime(pass_time, '%Y-%m-%d %H:%M:%S') END AS observed_at
  FROM hotspot_detections
), keyed AS (
  SELECT *, CAST(year(observed_at) AS INTEGER) AS year, CAST(month(observed_at) AS INTEGER) AS month,
         CAST(day(observed_at) AS INTEGER) AS day, CAST(weekofyear(observed_at) AS INTEGER) AS week
  FROM parsed
)"""

# Cleaned detections: clamped dry days, precipitation and FRP.
CLEAN_CTE = PARSED_CTE + """, clean AS (
  SELECT detection_id, observed_at, year, month, day, week, satellite, country, state, municipality,
    biome,
    CASE WHEN dry_days IS NULL OR isnan(dry_days) OR dry_days < 0 THEN 0.0 ELSE dry_days END AS dry_days,
    CASE WHEN precipitation IS NULL OR isnan(precipitation) OR precipitation < 0 THEN 0.0
         ELSE precipitation END AS precipitation,
    fire_risk, industrial_area_id,
    CASE WHEN frp IS NULL OR isnan(frp) OR frp < 0 THEN 0.0 ELSE frp END AS frp,
    latitude, longitude, ingested_at, source_file
  FROM keyed
)"""

WEEKLY_CTE = CLEAN_CTE + """, weekly AS (
  SELECT week, municipality, state, year, month, biome,
    avg(frp) AS frp_mean, max(frp) AS frp_max, sum(precipitation) AS precipitation_total,
    max(dry_days) AS dry_days_max, avg(latitude) AS latitude, avg(longitude) AS longitude
  FROM clean
  WHERE week IS NOT NULL AND municipality IS NOT NULL AND state IS NOT NULL
    AND year IS NOT NULL AND month IS NOT NULL AND biome IS NOT NULL
  GROUP BY week, municipality, state, year, month, biome
)"""

# Dry days and fire risk: invalid -> NULL -> exact median of valid values.
IMPUTED_CTE = """marked AS (
  SELECT * REPLACE (
    CASE WHEN dry_days >= 0 AND NOT isnan(dry_days) THEN dry_days END AS dry_days,
    CASE WHEN fire_risk >= 0 AND NOT isnan(fire_risk) THEN fire_risk END AS fire_risk)
  FROM hotspot_detections
), medians AS (
  SELECT quantile_cont(dry_days, 0.5) AS dry_med, quantile_cont(fire_risk, 0.5) AS risk_med FROM marked
), imputed AS (
  SELECT m.* REPLACE (coalesce(m.dry_days, d.dry_med) AS dry_days,
                      coalesce(m.fire_risk, d.risk_med) AS fire_risk)
  FROM marked m, medians d
)"""

DAILY_CTE = IMPUTED_CTE + """, iparsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(pass_time,
           '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN try_strptime(pass_time, '%Y-%m-%d %H:%M:%S') END AS observed_at
  FROM imputed
), ikeyed AS (
  SELECT *, CAST(year(observed_at) AS INTEGER) AS year, CAST(month(observed_at) AS INTEGER) AS month,
         CAST(day(observed_at) AS INTEGER) AS day, CAST(weekofyear(observed_at) AS INTEGER) AS week
  FROM iparsed
  WHERE observed_at IS NOT NULL AND municipality IS NOT NULL AND state IS NOT NULL
), biome_counts AS (
  SELECT week, municipality, state, year, month, day, biome, count(*) AS n
  FROM ikeyed WHERE biome IS NOT NULL
  GROUP BY ALL
), modal AS (
  SELECT week, municipality, state, year, month, day, biome FROM (
    SELECT *, row_number() OVER (PARTITION BY week, municipality, state, year, month, day
                                 ORDER BY n DESC, biome ASC) AS rn FROM biome_counts) WHERE rn = 1
), daily AS (
  SELECT k.week, k.municipality, k.state, k.year, k.month, k.day,
    CAST(count(*) AS BIGINT) AS detections, avg(k.fire_risk) AS fire_risk_mean,
    coalesce(sum(CASE WHEN NOT isnan(k.precipitation) THEN k.precipitation END), 0.0) AS precipitation_total,
    max(k.dry_days) AS dry_days_max, any_value(m.biome) AS biome, 1 AS had_fire
  FROM ikeyed k LEFT JOIN modal m USING (week, municipality, state, year, month, day)
  GROUP BY k.week, k.municipality, k.state, k.year, k.month, k.day
)"""

COUNT_BY_BIOME = """
SELECT biome, CAST(count(*) AS BIGINT) AS detections,
       CAST(row_number() OVER (ORDER BY count(*) DESC, biome ASC) AS INTEGER) AS position
FROM hotspot_detections WHERE biome IS NOT NULL GROUP BY biome
"""

COUNT_BY_STATE = """
SELECT state, CAST(count(*) AS BIGINT) AS detections,
       CAST(row_number() OVER (ORDER BY count(*) DESC, state ASC) AS INTEGER) AS position
FROM hotspot_detections WHERE state IS NOT NULL GROUP BY state
"""

COUNT_BY_MONTH = "WITH " + PARSED_CTE + """
SELECT CAST(month AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS detections
FROM keyed WHERE month IS NOT NULL GROUP BY month
"""

MUNICIPALITY_CENTROIDS = """
SELECT municipality, state, biome, avg(latitude) AS latitude, avg(longitude) AS longitude,
       CAST(count(*) AS BIGINT) AS detections
FROM hotspot_detections
WHERE municipality IS NOT NULL AND state IS NOT NULL AND biome IS NOT NULL
GROUP BY municipality, state, biome
"""

CLEAN_DETECTIONS = "WITH " + CLEAN_CTE + " SELECT * FROM clean"

WEEKLY_ROLLUP = "WITH " + WEEKLY_CTE + " SELECT * FROM weekly"

DAILY_ROLLUP = "WITH " + DAILY_CTE + " SELECT * FROM daily"


def _profile_sql(keys: str, order: str) -> str:
    return "WITH " + WEEKLY_CTE + f""", last AS (
  SELECT {keys}, month, biome FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn FROM weekly) WHERE rn = 1
), means AS (
  SELECT {keys}, avg(precipitation_total) AS precipitation_total, avg(dry_days_max) AS dry_days_max,
         avg(latitude) AS latitude, avg(longitude) AS longitude, CAST(count(*) AS BIGINT) AS weekly_rows
  FROM weekly GROUP BY {keys}
)
SELECT {keys}, l.month, l.biome, m.precipitation_total, m.dry_days_max, m.latitude, m.longitude,
       m.weekly_rows
FROM means m JOIN last l USING ({keys})
"""


MUNICIPALITY_PROFILE = _profile_sql(
    "municipality", "week DESC, state DESC, year DESC, month DESC, biome DESC")

PLACE_PROFILE = _profile_sql(
    "municipality, state", "week DESC, year DESC, month DESC, biome DESC")

CHRONOLOGICAL_PROFILE = _profile_sql(
    "municipality", "year DESC, month DESC, week DESC, state DESC, biome DESC")

_NUMERIC = ["dry_days", "precipitation", "fire_risk", "industrial_area_id", "frp", "latitude", "longitude"]

DESCRIBE_NUMERIC = "WITH long AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, {i} AS ord, CAST({c} AS DOUBLE) AS value FROM hotspot_detections"
    for i, c in enumerate(_NUMERIC)) + """
), present AS (
  SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)
), names AS (
  SELECT DISTINCT column_name FROM long
)
SELECT n.column_name, CAST(count(p.value) AS BIGINT) AS count, avg(p.value) AS mean,
       stddev_samp(p.value) AS std, min(p.value) AS min,
       quantile_cont(p.value, 0.25) AS p25, quantile_cont(p.value, 0.5) AS p50,
       quantile_cont(p.value, 0.75) AS p75, max(p.value) AS max
FROM names n LEFT JOIN present p USING (column_name)
GROUP BY n.column_name
"""

_MEASURES = ["detections", "fire_risk_mean", "precipitation_total", "dry_days_max"]

DAILY_CORRELATION_MATRIX = "WITH " + DAILY_CTE + ", pairs AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM daily"
    for a in _MEASURES for b in _MEASURES) + """
), stats AS (
  SELECT col_a, col_b,
    count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)) AS n,
    covar_samp(x, y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)) AS c,
    stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)) AS sx,
    stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)) AS sy
  FROM pairs GROUP BY col_a, col_b
)
SELECT col_a, col_b,
  CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN
    CASE WHEN col_a = col_b THEN 1.0 ELSE greatest(-1.0, least(1.0, c / (sx * sy))) END END AS corr
FROM stats
"""

FIRE_RISK_QUANTILE = "WITH " + DAILY_CTE + """
SELECT 0.2 AS p, quantile_cont(fire_risk_mean, 0.2) AS quantile FROM daily
"""

DEDUPLICATE_DETECTIONS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY detection_id ORDER BY ingested_at, source_file,
    pass_time NULLS FIRST, satellite NULLS FIRST, country NULLS FIRST, state NULLS FIRST,
    municipality NULLS FIRST, biome NULLS FIRST, dry_days NULLS FIRST, precipitation NULLS FIRST,
    fire_risk NULLS FIRST, industrial_area_id NULLS FIRST, frp NULLS FIRST, latitude NULLS FIRST,
    longitude NULLS FIRST) AS rn
  FROM hotspot_detections) WHERE rn = 1
"""

_QUALITY = [("detection_id", "text"), ("pass_time", "time"), ("satellite", "text"), ("country", "text"),
            ("state", "text"), ("municipality", "text"), ("biome", "text"), ("dry_days", "double"),
            ("precipitation", "double"), ("fire_risk", "double"), ("industrial_area_id", "long"),
            ("frp", "double"), ("latitude", "double"), ("longitude", "double")]


def _quality_row(col: str, kind: str) -> str:
    nan = f"count(*) FILTER (WHERE isnan({col}))" if kind == "double" else "0"
    neg = {"double": f"count(*) FILTER (WHERE {col} < 0 AND NOT isnan({col}))",
           "long": f"count(*) FILTER (WHERE {col} < 0)"}.get(kind, "0")
    bad = ("count(*) FILTER (WHERE pass_time IS NOT NULL AND NOT coalesce(regexp_full_match(pass_time, "
           "'[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND "
           "try_strptime(pass_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))") if kind == "time" else "0"
    return (f"  SELECT '{col}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS nulls, CAST({nan} AS BIGINT) AS nan, "
            f"CAST({neg} AS BIGINT) AS negative, CAST({bad} AS BIGINT) AS invalid FROM hotspot_detections")


DETECTION_QUALITY_REPORT = "\nUNION ALL\n".join(_quality_row(c, k) for c, k in _QUALITY)

IMPUTE_DRY_DAYS_FIRE_RISK = "WITH " + IMPUTED_CTE + " SELECT * FROM imputed"

SORTED_DOMAINS = """
WITH vals AS (
  SELECT DISTINCT 'state' AS domain, state AS value FROM hotspot_detections WHERE state IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'municipality', municipality FROM hotspot_detections WHERE municipality IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'biome', biome FROM hotspot_detections WHERE biome IS NOT NULL
)
SELECT domain, value, CAST(row_number() OVER (PARTITION BY domain ORDER BY value) AS INTEGER) AS position
FROM vals
"""

DISTINCT_SATELLITES = """
SELECT satellite, CAST(count(*) AS BIGINT) AS detections FROM hotspot_detections GROUP BY satellite
"""

TABLE_SHAPE = """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(16 AS INTEGER) AS column_count FROM hotspot_detections
"""

_TYPES = [("detection_id", "string"), ("pass_time", "string"), ("satellite", "string"),
          ("country", "string"), ("state", "string"), ("municipality", "string"), ("biome", "string"),
          ("dry_days", "double"), ("precipitation", "double"), ("fire_risk", "double"),
          ("industrial_area_id", "bigint"), ("frp", "double"), ("latitude", "double"),
          ("longitude", "double"), ("ingested_at", "timestamp"), ("source_file", "string")]

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"  SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL"
    + (f" AND NOT isnan({c})" if t == "double" else "") + ") AS BIGINT) AS present FROM hotspot_detections"
    for i, (c, t) in enumerate(_TYPES))

NAMESAKE_REPORT = """
SELECT municipality, CAST(count(DISTINCT state) AS BIGINT) AS states,
       list_sort(list(DISTINCT state)) AS state_list, CAST(count(*) AS BIGINT) AS detections
FROM hotspot_detections WHERE municipality IS NOT NULL AND state IS NOT NULL
GROUP BY municipality HAVING count(DISTINCT state) >= 2
"""

ENCODER_CTE = WEEKLY_CTE + """, encoder AS (
  SELECT biome, CAST(row_number() OVER (ORDER BY biome) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT biome FROM weekly)
)"""

BIOME_ENCODER = "WITH " + ENCODER_CTE + " SELECT * FROM encoder"

FEATURES_CTE = ENCODER_CTE + """, features AS (
  SELECT w.week, w.municipality, w.state, w.year, w.month, w.biome,
    CASE WHEN w.year IN (2023, 2024) THEN 'train' ELSE 'test' END AS split,
    sin(w.month * (2 * pi() / 12)) AS month_sin, cos(w.month * (2 * pi() / 12)) AS month_cos,
    sin(w.week * (2 * pi() / 52)) AS week_sin, cos(w.week * (2 * pi() / 52)) AS week_cos,
    w.precipitation_total, w.dry_days_max, e.code AS biome_code, w.latitude, w.longitude,
    w.frp_mean AS label
  FROM weekly w LEFT JOIN encoder e USING (biome)
  WHERE w.year IN (2023, 2024, 2025)
)"""

REGRESSION_FEATURE_TABLE = "WITH " + FEATURES_CTE + " SELECT * FROM features"

TARGET_DISTRIBUTION = "WITH " + FEATURES_CTE + """
SELECT CAST(count(*) AS BIGINT) AS rows, avg(label) AS mean, quantile_cont(label, 0.5) AS median,
       quantile_cont(label, 0.25) AS p25, quantile_cont(label, 0.75) AS p75,
       min(label) AS min, max(label) AS max
FROM features WHERE split = 'train'
"""

THRESHOLDS_CTE = WEEKLY_CTE + """, thresholds AS (
  SELECT quantile_cont(frp_mean, 0.33) AS low, quantile_cont(frp_mean, 0.66) AS high
  FROM weekly WHERE year IN (2023, 2024)
)"""

RISK_THRESHOLDS = "WITH " + THRESHOLDS_CTE + " SELECT * FROM thresholds"

OBSERVED_WEEKLY_TIERS = "WITH " + THRESHOLDS_CTE + """
SELECT w.week, w.municipality, w.state, w.year, w.month, w.biome,
  CASE WHEN w.year IN (2023, 2024) THEN 'train' ELSE 'test' END AS split, w.frp_mean,
  CASE WHEN w.frp_mean < t.low THEN 'low' WHEN w.frp_mean < t.high THEN 'medium' ELSE 'high' END AS risk
FROM weekly w, thresholds t WHERE w.year IN (2023, 2024, 2025)
"""

# Profile per municipality name (highest week number wins), as a CTE over ``weekly``.
PROFILE_CTE = ENCODER_CTE + """, profile_last AS (
  SELECT municipality, month, biome FROM (
    SELECT *, row_number() OVER (PARTITION BY municipality
                                 ORDER BY week DESC, state DESC, year DESC, month DESC, biome DESC) AS rn
    FROM weekly) WHERE rn = 1
), profile AS (
  SELECT l.municipality, l.month, l.biome, m.precipitation_total, m.dry_days_max, m.latitude, m.longitude
  FROM profile_last l JOIN (
    SELECT municipality, avg(precipitation_total) AS precipitation_total, avg(dry_days_max) AS dry_days_max,
           avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM weekly GROUP BY municipality) m USING (municipality)
)"""

# Next week's features per municipality for a forecast made on 2025-12-31.
MAP_SCORING_INPUTS = "WITH " + PROFILE_CTE + """, tw AS (
  SELECT CAST(weekofyear(DATE '2025-12-31') % 52 + 1 AS INTEGER) AS target_week
)
SELECT p.municipality, tw.target_week, p.month,
  sin(p.month * (2 * pi() / 12)) AS month_sin, cos(p.month * (2 * pi() / 12)) AS month_cos,
  sin(tw.target_week * (2 * pi() / 52)) AS week_sin, cos(tw.target_week * (2 * pi() / 52)) AS week_cos,
  p.precipitation_total, p.dry_days_max, e.code AS biome_code, p.latitude, p.longitude
FROM profile p CROSS JOIN tw LEFT JOIN encoder e USING (biome)
"""

SCENARIO_VALIDATION = "WITH " + ENCODER_CTE + """, centroids AS (
  SELECT municipality, state, biome, avg(latitude) AS latitude, avg(longitude) AS longitude
  FROM hotspot_detections
  WHERE municipality IS NOT NULL AND state IS NOT NULL AND biome IS NOT NULL
  GROUP BY municipality, state, biome
), places AS (
  SELECT municipality, state, biome, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY municipality ORDER BY state, biome) AS rn FROM centroids)
  WHERE rn = 1 AND municipality IN (SELECT municipality FROM weekly)
), first_biome AS (
  SELECT biome AS first_label FROM encoder WHERE code = 0
), req AS (
  SELECT r.request_id, r.municipality, r.biome, r.target_date,
    coalesce(r.precipitation, 30.0) AS precip, coalesce(r.dry_days, 5) AS dd,
    p.municipality AS place, p.biome AS place_biome, p.latitude AS plat, p.longitude AS plon,
    e1.biome AS req_label, e2.code AS place_code, f.first_label
  FROM scenario_requests r
  LEFT JOIN places p ON r.municipality = p.municipality
  LEFT JOIN encoder e1 ON r.biome = e1.biome
  LEFT JOIN encoder e2 ON p.biome = e2.biome
  LEFT JOIN first_biome f ON true
), checked AS (
  SELECT *,
    CASE WHEN target_date IS NULL THEN 'missing_date'
         WHEN municipality IS NOT NULL AND place IS NULL THEN 'unknown_municipality'
         WHEN biome IS NOT NULL AND req_label IS NULL THEN 'unknown_biome'
         WHEN isnan(precip) OR precip < 0 OR precip > 300 THEN 'precipitation_out_of_range'
         WHEN dd < 0 OR dd > 365 THEN 'dry_days_out_of_range'
         ELSE 'ok' END AS status,
    CASE WHEN biome IS NOT NULL THEN biome
         WHEN municipality IS NULL THEN first_label
         WHEN place_code IS NOT NULL THEN place_biome
         ELSE first_label END AS chosen_biome
  FROM req
)
SELECT c.request_id, c.status,
  CASE WHEN c.status = 'ok' THEN coalesce(c.plat, CASE WHEN c.municipality IS NULL THEN -15.0 END) END AS latitude,
  CASE WHEN c.status = 'ok' THEN coalesce(c.plon, CASE WHEN c.municipality IS NULL THEN -50.0 END) END AS longitude,
  CASE WHEN c.status = 'ok' THEN c.chosen_biome END AS biome,
  CASE WHEN c.status = 'ok' THEN e.code END AS biome_code,
  CASE WHEN c.status = 'ok' THEN CAST(c.precip AS DOUBLE) END AS precipitation,
  CASE WHEN c.status = 'ok' THEN CAST(c.dd AS INTEGER) END AS dry_days,
  CASE WHEN c.status = 'ok' THEN CAST(weekofyear(c.target_date) AS INTEGER) END AS week,
  CASE WHEN c.status = 'ok' THEN CAST(month(c.target_date) AS INTEGER) END AS month
FROM checked c LEFT JOIN encoder e ON c.chosen_biome = e.biome
"""


def _draw(seed: int, salt: str, *keys: str) -> str:
    """Keyed uniform in [0, 1): the first 15 hex digits of a SHA-256 of
    (seed, salt, keys) joined by U+0001, over 2^60. Keys must be non-NULL."""
    parts = ", ".join([f"'{seed}'", f"'{salt}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return (f"(CAST(('0x' || substr(sha256(concat_ws(chr(1), {parts})), 1, 15))::BIGINT AS DOUBLE)"
            " / 1152921504606846976.0)")


_PLACE_DAY = ("municipality", "state", "year", "month", "day")

# Daily positives plus one synthetic no-fire twin each (seed 42).
NEGATIVES_CTE = DAILY_CTE + f""", q AS (
  SELECT coalesce(quantile_cont(fire_risk_mean, 0.2), 0.0) AS q FROM daily
), examples AS (
  SELECT week, municipality, state, year, month, day, detections, fire_risk_mean, precipitation_total,
         dry_days_max, biome, had_fire FROM daily
  UNION ALL
  SELECT week, municipality, state, year, month, day, CAST(0 AS BIGINT) AS detections,
    {_draw(42, "fire_risk", *_PLACE_DAY)} * q.q AS fire_risk_mean,
    20.0 + {_draw(42, "precipitation", *_PLACE_DAY)} * 80.0 AS precipitation_total,
    CAST(floor({_draw(42, "dry_days", *_PLACE_DAY)} * 3) AS DOUBLE) AS dry_days_max,
    biome, 0 AS had_fire
  FROM daily, q
)"""

SYNTHESIZE_NEGATIVES = "WITH " + NEGATIVES_CTE + " SELECT * FROM examples"

# Encoded classifier features of every example; a missing biome is its own label.
CLASSIFICATION_CTE = NEGATIVES_CTE + """, labels AS (
  SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT coalesce(biome, '<missing>') AS label FROM examples)
), encoded AS (
  SELECT e.municipality, e.state, e.year, e.month, e.day, e.week,
    CAST(e.precipitation_total AS DOUBLE) AS precipitation_total,
    CAST(e.dry_days_max AS DOUBLE) AS dry_days_max, l.code AS biome_code,
    sin(e.week * (2 * pi() / 52)) AS week_sin, cos(e.week * (2 * pi() / 52)) AS week_cos, e.had_fire
  FROM examples e JOIN labels l ON coalesce(e.biome, '<missing>') = l.label
)"""

CLASSIFICATION_FEATURE_TABLE = "WITH " + CLASSIFICATION_CTE + " SELECT * FROM encoded"

# Per class, the ceil(0.2 n) examples with the smallest keyed draws are 'test'.
SPLIT_CTE = CLASSIFICATION_CTE + f""", drawn AS (
  SELECT *, {_draw(42, "split", *_PLACE_DAY, "had_fire")} AS u,
         count(*) OVER (PARTITION BY had_fire) AS n
  FROM encoded
), split AS (
  SELECT municipality, state, year, month, day, had_fire,
    CASE WHEN row_number() OVER (PARTITION BY had_fire
                                 ORDER BY u, municipality, state, year, month, day, had_fire)
              <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
  FROM drawn
)"""

STRATIFIED_SPLIT = "WITH " + SPLIT_CTE + " SELECT * FROM split"

CLASS_BALANCE = "WITH " + SPLIT_CTE + """, parts AS (
  SELECT 'all' AS stage, had_fire, CAST(count(*) AS BIGINT) AS rows FROM split GROUP BY had_fire
  UNION ALL
  SELECT split, had_fire, CAST(count(*) AS BIGINT) FROM split GROUP BY split, had_fire
)
SELECT * FROM parts
UNION ALL
SELECT 'train_oversampled', had_fire, (SELECT max(rows) FROM parts WHERE stage = 'train')
FROM parts WHERE stage = 'train'
"""


# Per export file: rows, parseable pass times, rows loaded 2+ days (UTC dates)
# after the pass, the largest lag, and re-delivered detection ids.
INGESTION_REPORT = "WITH " + PARSED_CTE + """, firsts AS (
  SELECT detection_id, min(ingested_at) AS first_at FROM hotspot_detections GROUP BY detection_id
), first_files AS (
  SELECT h.detection_id, f.first_at, min(h.source_file) AS first_file
  FROM hotspot_detections h JOIN firsts f ON h.detection_id = f.detection_id AND h.ingested_at = f.first_at
  GROUP BY h.detection_id, f.first_at
), tagged AS (
  SELECT k.source_file, k.observed_at,
    date_diff('day', CAST(observed_at AS DATE), CAST(timezone('UTC', k.ingested_at) AS DATE)) AS lag,
    (k.ingested_at > f.first_at OR (k.ingested_at = f.first_at AND k.source_file > f.first_file)) AS again
  FROM keyed k JOIN first_files f ON k.detection_id = f.detection_id
)
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(observed_at) AS BIGINT) AS parsed,
  CAST(count(*) FILTER (WHERE lag >= 2) AS BIGINT) AS late, max(lag) AS max_lag_days,
  CAST(count(*) FILTER (WHERE again) AS BIGINT) AS redelivered
FROM tagged GROUP BY source_file
"""


# Mean and P90 of weekly mean FRP per biome and calendar month, 2023-2024.
SEASONAL_INTENSITY = "WITH " + WEEKLY_CTE + """
SELECT biome, month, CAST(count(*) AS BIGINT) AS weekly_rows, avg(frp_mean) AS frp_mean,
       quantile_cont(frp_mean, 0.9) AS frp_p90
FROM weekly WHERE year IN (2023, 2024) GROUP BY biome, month
"""
