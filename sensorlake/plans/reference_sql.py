"""Reference SQL for the report jobs, in DuckDB's dialect.

Each constant states in plain SQL what one job returns, over the API tables
registered as views under their names.  The tests run the job in Spark and
the SQL in DuckDB over small tables and compare the results.  Parameters
are the jobs' defaults.
"""

# Latest reply per series and run date, its in-window samples (00:00 UTC of
# the run date minus 23 hours up to 00:00 UTC, inclusive) and the series'
# phenomenon from the latest-fetched station record listing it.
_SAMPLES = """
latest AS (
  SELECT * FROM series_fetches
  QUALIFY row_number() OVER (PARTITION BY series_id, run_date ORDER BY fetched_at DESC) = 1
),
entries AS (
  SELECT fetched_at, station_id, page,
         unnest(timeseries) AS ts, generate_subscripts(timeseries, 1) AS pos
  FROM station_details
),
phen AS (
  SELECT sid AS series_id, pid AS phenomenon_id FROM (
    SELECT CASE WHEN regexp_full_match(trim(ts.series_id), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(ts.series_id) AS BIGINT) END AS sid,
           CASE WHEN regexp_full_match(trim(ts.phenomenon.id), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(ts.phenomenon.id) AS BIGINT) END AS pid,
           fetched_at, station_id, page, pos
    FROM entries)
  WHERE sid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sid
                             ORDER BY fetched_at DESC, station_id DESC, page DESC, pos DESC) = 1
),
exploded AS (
  SELECT series_id, station_id, run_date, fetched_at, unnest(values) AS s
  FROM latest WHERE values IS NOT NULL
),
series_samples AS (
  SELECT series_id, station_id, run_date, fetched_at,
         s.timestamp AS sample_ts, s.value AS value,
         (s.value IS NOT NULL AND NOT isnan(s.value)) AS ok
  FROM exploded
  WHERE s.timestamp BETWEEN date_diff('day', DATE '1970-01-01', run_date)::BIGINT * 86400000 - 82800000
                        AND date_diff('day', DATE '1970-01-01', run_date)::BIGINT * 86400000
),
samples AS (
  SELECT x.*, p.phenomenon_id FROM series_samples x JOIN phen p USING (series_id)
),
positioned AS (
  SELECT series_id, station_id, run_date, fetched_at, unnest(values) AS s,
         generate_subscripts(values, 1) AS pos
  FROM latest WHERE values IS NOT NULL
),
dedup AS (
  SELECT series_id, station_id, run_date, fetched_at, s.timestamp AS sample_ts, s.value AS value,
         (s.value IS NOT NULL AND NOT isnan(s.value)) AS ok
  FROM positioned
  WHERE s.timestamp BETWEEN date_diff('day', DATE '1970-01-01', run_date)::BIGINT * 86400000 - 82800000
                        AND date_diff('day', DATE '1970-01-01', run_date)::BIGINT * 86400000
  QUALIFY row_number() OVER (PARTITION BY series_id, run_date, s.timestamp ORDER BY pos DESC) = 1
)
"""

# One run date's listing entries and station records, and the ingest walk.
_RUN_DATE = "2024-03-15"
_WALK = f"""
entries AS (
  SELECT * FROM station_catalog WHERE listed_on = DATE '{_RUN_DATE}'
  QUALIFY row_number() OVER (PARTITION BY list_pos ORDER BY station_id) = 1
),
rec AS (
  SELECT * FROM station_details WHERE fetched_on = DATE '{_RUN_DATE}'
  QUALIFY row_number() OVER (PARTITION BY station_id, page ORDER BY fetched_at DESC) = 1
),
rec_series AS (
  SELECT station_id, page, station_label, geometry, unnest(timeseries) AS ts,
         generate_subscripts(timeseries, 1) AS pos
  FROM rec
),
ser AS (
  SELECT *, (row_number() OVER (PARTITION BY station_id ORDER BY page, pos) - 1)::INTEGER
              AS series_pos
  FROM rec_series
),
walk AS (
  SELECT e.list_pos, s.*, s.ts.series_id AS series_id,
         concat('{_RUN_DATE}/', s.ts.feature.id, '/', s.ts.category.id, '.json') AS doc_key
  FROM entries e JOIN ser s USING (station_id)
),
day_replies AS (
  SELECT * FROM series_fetches WHERE run_date = DATE '{_RUN_DATE}'
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC) = 1
)
"""

STATION_DAILY_STATS_SQL = f"""
WITH {_SAMPLES}
SELECT run_date, station_id, phenomenon_id,
       count(*) AS n_samples,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(value)) AS n_nan,
       min(value) FILTER (WHERE ok) AS min_value,
       max(value) FILTER (WHERE ok) AS max_value,
       avg(value) FILTER (WHERE ok) AS mean_value
FROM samples GROUP BY ALL
"""

PHENOMENON_DAILY_NETWORK_AVG_SQL = f"""
WITH {_SAMPLES},
per_station AS (
  SELECT run_date, phenomenon_id, station_id, avg(value) AS m, sum(value) AS s, count(*) AS n
  FROM samples WHERE ok GROUP BY ALL
)
SELECT run_date, phenomenon_id, count(*) AS n_stations,
       avg(m) AS mean_of_station_means, sum(s) / sum(n) AS mean_of_samples
FROM per_station GROUP BY ALL
"""

POLLUTANT_PAIR_CORRELATION_SQL = f"""
WITH {_SAMPLES},
pairs AS (
  SELECT station_id, sample_ts,
         avg(value) FILTER (WHERE phenomenon_id = 5) AS va,
         avg(value) FILTER (WHERE phenomenon_id = 6001) AS vb
  FROM samples WHERE ok AND phenomenon_id IN (5, 6001) GROUP BY ALL
)
SELECT station_id, count(*) AS n_pairs,
       CASE WHEN min(va) = max(va) OR min(vb) = max(vb) THEN NULL ELSE corr(va, vb) END
         AS correlation
FROM pairs WHERE va IS NOT NULL AND vb IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

STATION_DAY_WIDE_SQL = f"""
WITH {_SAMPLES}
SELECT run_date, station_id,
       avg(value) FILTER (WHERE phenomenon_id = 5) AS pm10,
       avg(value) FILTER (WHERE phenomenon_id = 6001) AS pm25,
       avg(value) FILTER (WHERE phenomenon_id = 8) AS no2,
       avg(value) FILTER (WHERE phenomenon_id = 71) AS co2,
       avg(value) FILTER (WHERE phenomenon_id = 1) AS so2
FROM samples WHERE ok AND phenomenon_id IN (5, 6001, 8, 71, 1)
GROUP BY ALL
"""

THRESHOLD_EXCEEDANCE_HOURS_SQL = f"""
WITH {_SAMPLES},
hourly AS (
  SELECT run_date, station_id, sample_ts, avg(value) AS v
  FROM samples WHERE ok AND phenomenon_id = 5 GROUP BY ALL
)
SELECT run_date, station_id, count(*) AS valid_hours,
       count(*) FILTER (WHERE v > 50) AS exceed_hours, max(v) AS max_value
FROM hourly GROUP BY ALL
"""

STATION_MONTHLY_AVG_SQL = f"""
WITH {_SAMPLES}
SELECT station_id, phenomenon_id, strftime(epoch_ms(sample_ts), '%Y-%m') AS month,
       count(*) AS n_values, count(DISTINCT run_date) AS n_days, avg(value) AS mean_value
FROM samples WHERE ok GROUP BY ALL
"""

MART_ROLLUP_SQL = f"""
WITH {_SAMPLES}
SELECT CASE grouping(run_date, station_id, phenomenon_id)
         WHEN 0 THEN 'station_day' WHEN 2 THEN 'phenomenon_day'
         WHEN 6 THEN 'phenomenon' ELSE 'all' END AS level,
       run_date, station_id, phenomenon_id, count(*) AS n_values, avg(value) AS mean_value
FROM samples WHERE ok
GROUP BY GROUPING SETS ((run_date, station_id, phenomenon_id), (run_date, phenomenon_id),
                        (phenomenon_id), ())
"""

TOP_STATIONS_PER_POLLUTANT_DAY_SQL = f"""
WITH {_SAMPLES},
means AS (
  SELECT run_date, phenomenon_id, station_id, avg(value) AS mean_value
  FROM samples WHERE ok GROUP BY ALL
)
SELECT run_date, phenomenon_id,
       row_number() OVER (PARTITION BY run_date, phenomenon_id
                          ORDER BY mean_value DESC, station_id ASC)::INTEGER AS rank,
       station_id, mean_value
FROM means
QUALIFY rank <= 10
"""

HOURLY_NETWORK_PROFILE_SQL = f"""
WITH {_SAMPLES}
SELECT phenomenon_id, ((sample_ts // 3600000) % 24)::INTEGER AS hour, count(*) AS n_values,
       count(DISTINCT station_id) AS n_stations, avg(value) AS mean_value
FROM samples WHERE ok GROUP BY ALL
"""

LOCAL_DAY_AVG_SQL = f"""
WITH {_SAMPLES}
SELECT station_id, phenomenon_id,
       CAST(timezone('Europe/Brussels', epoch_ms(sample_ts)::TIMESTAMPTZ) AS DATE) AS local_date,
       count(*) AS n_samples, avg(value) FILTER (WHERE ok) AS average_measurement
FROM samples GROUP BY ALL
"""

SERIES_COMPLETENESS_DAILY_SQL = f"""
WITH {_SAMPLES},
present AS (
  SELECT series_id, run_date, count(DISTINCT sample_ts) AS n
  FROM series_samples WHERE ok GROUP BY ALL
)
SELECT l.series_id, l.run_date, l.status AS latest_status,
       coalesce(p.n, 0) AS present, coalesce(p.n, 0) / 24.0 AS completeness
FROM latest l LEFT JOIN present p USING (series_id, run_date)
"""

DUPLICATE_SAMPLES_REPORT_SQL = """
WITH d AS (
  SELECT series_id, fetched_at, unnest(values) AS s FROM series_fetches WHERE values IS NOT NULL
)
SELECT series_id, s.timestamp AS sample_ts, count(*) AS deliveries,
       count(DISTINCT s.value) + max(CASE WHEN s.value IS NULL THEN 1 ELSE 0 END)
         AS distinct_values,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM d GROUP BY ALL HAVING count(*) >= 2
"""

SAMPLE_DEDUP_LATEST_FETCH_SQL = """
WITH d AS (
  SELECT series_id, run_date, fetched_at, unnest(values) AS s,
         generate_subscripts(values, 1) AS pos
  FROM series_fetches WHERE values IS NOT NULL
)
SELECT series_id, s.timestamp AS sample_ts, s.value AS value, fetched_at, run_date
FROM d
QUALIFY row_number() OVER (PARTITION BY series_id, s.timestamp
                           ORDER BY fetched_at DESC, pos DESC) = 1
"""

LATE_FETCH_REPORT_SQL = """
WITH f AS (
  SELECT series_id, run_date, min(fetched_at) FILTER (WHERE values IS NOT NULL) AS first_ok_at
  FROM series_fetches GROUP BY ALL
)
SELECT series_id, run_date, first_ok_at,
       (epoch_us(first_ok_at) - epoch_us(CAST(run_date + 1 AS TIMESTAMP))) / 3600000000.0
         AS hours_late
FROM f
WHERE first_ok_at IS NULL OR first_ok_at > CAST(run_date + 1 AS TIMESTAMP) + INTERVAL 24 HOUR
"""

ORPHAN_FETCHES_SQL = """
WITH listed AS (
  SELECT DISTINCT station_id, fetched_on, unnest(timeseries).series_id AS sid
  FROM station_details
)
SELECT f.series_id, f.station_id, f.run_date, count(*) AS n_rows,
       sum(coalesce(len(f.values), 0)) AS n_samples
FROM series_fetches f
WHERE NOT EXISTS (SELECT 1 FROM listed l
                  WHERE l.station_id = f.station_id AND l.fetched_on = f.run_date
                    AND l.sid = CAST(f.series_id AS VARCHAR))
GROUP BY ALL
"""

DATETIME_STRING_SQL = """
WITH t AS (
  SELECT DISTINCT unnest(values).timestamp AS sample_ts FROM series_fetches
  WHERE values IS NOT NULL
)
SELECT sample_ts, strftime(epoch_ms(sample_ts), '%Y-%m-%d %H:%M:%S') AS datetime_text,
       epoch_ms(sample_ts) AS datetime
FROM t
"""

STATION_PHENOMENON_COVERAGE_SQL = """
WITH e AS (
  SELECT station_id, fetched_on, unnest(timeseries) AS ts FROM station_details
),
p AS (
  SELECT station_id, fetched_on, ts.series_id AS series_id,
         CASE WHEN regexp_full_match(trim(ts.phenomenon.id), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(ts.phenomenon.id) AS BIGINT) END AS phenomenon_id
  FROM e
)
SELECT station_id, phenomenon_id, count(DISTINCT series_id) AS n_series,
       min(fetched_on) AS first_day, max(fetched_on) AS last_day,
       count(DISTINCT fetched_on) AS days_listed
FROM p WHERE phenomenon_id IS NOT NULL GROUP BY ALL
"""

RAW_ARCHIVE_CURRENT_VERSIONS_SQL = """
SELECT doc_key, version_id, landed_at, body,
       count(*) OVER (PARTITION BY doc_key) AS n_versions
FROM raw_documents
QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY landed_at DESC, version_id DESC) = 1
"""

ROLLING_24H_MEAN_SQL = f"""
WITH {_SAMPLES}
SELECT series_id, sample_ts,
       count(CASE WHEN ok THEN value END) OVER w AS n_in_window,
       avg(CASE WHEN ok THEN value END) OVER w AS rolling_mean
FROM dedup
WINDOW w AS (PARTITION BY series_id ORDER BY sample_ts
             RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW)
"""

CONSECUTIVE_SAMPLE_DELTA_SQL = f"""
WITH {_SAMPLES}
SELECT series_id, sample_ts, lag(sample_ts) OVER w AS prev_ts,
       (sample_ts - lag(sample_ts) OVER w) / 3600000.0 AS gap_hours,
       value - lag(value) OVER w AS delta
FROM dedup
WINDOW w AS (PARTITION BY series_id ORDER BY sample_ts)
"""

STUCK_SENSOR_DETECTION_SQL = f"""
WITH {_SAMPLES},
v AS (
  SELECT series_id, sample_ts, value,
         CASE WHEN sample_ts - lag(sample_ts) OVER w = 3600000 AND value = lag(value) OVER w
              THEN 0 ELSE 1 END AS new_run
  FROM dedup WHERE ok
  WINDOW w AS (PARTITION BY series_id ORDER BY sample_ts)
),
r AS (
  SELECT *, sum(new_run) OVER (PARTITION BY series_id ORDER BY sample_ts
                               ROWS UNBOUNDED PRECEDING) AS run
  FROM v
)
SELECT series_id, min(sample_ts) AS run_start, max(sample_ts) AS run_end,
       count(*) AS run_length, any_value(value) AS value
FROM r GROUP BY series_id, run HAVING count(*) >= 6
"""

GAP_ISLANDS_PER_SERIES_SQL = f"""
WITH {_SAMPLES},
h AS (
  SELECT DISTINCT series_id, sample_ts FROM series_samples
  WHERE ok AND sample_ts % 3600000 = 0
),
g AS (
  SELECT series_id, sample_ts, lag(sample_ts) OVER (PARTITION BY series_id ORDER BY sample_ts)
         AS prev
  FROM h
)
SELECT series_id, prev + 3600000 AS gap_start, sample_ts - 3600000 AS gap_end,
       ((sample_ts - prev) // 3600000 - 1) AS hours
FROM g WHERE sample_ts - prev > 3600000
"""

MISSING_HOUR_INTERPOLATION_SQL = f"""
WITH {_SAMPLES},
p AS (
  SELECT series_id, sample_ts AS t1, value AS v1,
         lag(sample_ts) OVER w AS t0, lag(value) OVER w AS v0
  FROM dedup WHERE ok AND sample_ts % 3600000 = 0
  WINDOW w AS (PARTITION BY series_id ORDER BY sample_ts)
),
g AS (
  SELECT *, unnest(generate_series(t0 + 3600000, t1 - 3600000, 3600000)) AS t
  FROM p WHERE t1 - t0 > 3600000 AND t1 - t0 <= 4 * 3600000
)
SELECT series_id, t AS sample_ts, v0 + (v1 - v0) * (t - t0) / (t1 - t0) AS value FROM g
"""

LATEST_VALUE_PER_SERIES_SQL = f"""
WITH {_SAMPLES}
SELECT series_id, sample_ts, value FROM dedup
WHERE ok AND sample_ts <= 1713139200000
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY sample_ts DESC) = 1
"""

SAMPLE_VALIDATION_QUARANTINE_SQL = f"""
WITH {_SAMPLES},
r AS (
  SELECT series_id, sample_ts, value,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN isnan(value) THEN 'nan_value'
              WHEN sample_ts % 3600000 <> 0 THEN 'off_hour'
              WHEN value < 0 THEN 'negative' END AS reason
  FROM dedup
)
SELECT series_id, sample_ts, value, reason IS NULL AS accepted, reason FROM r
"""

STATION_CATALOG_SCAN_SQL = f"""
WITH {_WALK}
SELECT station_id, list_pos, station_label, geometry.coordinates AS coordinates FROM entries
"""

SERIES_MAP_EXPLODE_SQL = f"""
WITH {_WALK}
SELECT station_id, series_pos, ts.series_id AS series_id, ts.feature.id AS feature_id,
       ts.phenomenon.id AS phenomenon_id, ts.phenomenon.label AS phenomenon_label,
       ts.category.id AS category_id
FROM ser
"""

SERIES_VALUES_JOIN_SQL = f"""
WITH {_WALK}
SELECT s.station_id, s.series_pos, s.ts.series_id AS series_id, r.status, r.values,
       (r.series_id IS NOT NULL AND r.values IS NOT NULL) AS reply_ok
FROM ser s LEFT JOIN day_replies r
  ON r.series_id = TRY_CAST(trim(s.ts.series_id) AS BIGINT)
"""

TIME_WINDOW_FILTER_SQL = f"""
SELECT series_id, fetched_at, status,
       list_filter(values, lambda x: x.timestamp BETWEEN
         date_diff('day', DATE '1970-01-01', run_date)::BIGINT * 86400000 - 82800000
         AND date_diff('day', DATE '1970-01-01', run_date)::BIGINT * 86400000) AS values
FROM series_fetches WHERE run_date = DATE '{_RUN_DATE}' AND values IS NOT NULL
"""

RAW_KEY_LAST_WINS_SQL = f"""
WITH {_WALK}
SELECT doc_key, list_pos, series_id, count(*) OVER (PARTITION BY doc_key) AS candidates
FROM walk
QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY list_pos DESC, series_pos DESC) = 1
"""

INGEST_COUNTS_SQL = f"""
WITH {_WALK}
SELECT (SELECT count(*) FROM entries) AS n_stations, count(*) AS n_series,
       count(DISTINCT doc_key) AS n_documents
FROM walk
"""

FETCH_REQUESTS_BUILD_SQL = f"""
WITH {_WALK},
listed AS (SELECT DISTINCT station_id FROM entries)
SELECT 'list' AS kind, '' AS target_id, 'stations/' AS path
UNION ALL
SELECT 'station', CAST(station_id AS VARCHAR), 'stations/' || station_id || '?expanded=true'
FROM listed
UNION ALL
SELECT DISTINCT 'series', CAST(TRY_CAST(trim(ts.series_id) AS BIGINT) AS VARCHAR),
       'timeseries/' || TRY_CAST(trim(ts.series_id) AS BIGINT)
         || '/getData?timespan=PT23H/{_RUN_DATE}'
FROM ser WHERE station_id IN (SELECT station_id FROM listed)
  AND TRY_CAST(trim(ts.series_id) AS BIGINT) IS NOT NULL
"""

PHENOMENON_FILTER_SQL = f"""
WITH {_WALK},
p AS (
  SELECT station_id, series_pos, ts.series_id AS series_id,
         CASE WHEN regexp_full_match(trim(ts.phenomenon.id), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(ts.phenomenon.id) AS BIGINT) END AS phenomenon_id
  FROM ser
)
SELECT * FROM p WHERE phenomenon_id IN (5, 6001, 8, 71, 1)
"""

_HAVERSINE = """2 * 6371.0 * asin(least(1.0, sqrt(
    pow(sin(radians({lat2} - {lat1}) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""

STATIONS_NEAR_FILTER_SQL = f"""
WITH first AS (
  SELECT station_id, geometry.coordinates AS c FROM station_catalog
  WHERE listed_on = DATE '{_RUN_DATE}'
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY list_pos) = 1
),
d AS (
  SELECT station_id, {_HAVERSINE.format(lon1="c[1]", lat1="c[2]", lon2="4.35", lat2="50.85")}
           AS distance_km
  FROM first WHERE len(c) >= 2
)
SELECT * FROM d WHERE distance_km <= 50
"""

_DAILY_POSITIONS = """
daily AS (
  SELECT station_id, listed_on, station_label, geometry.coordinates AS coordinates,
         CASE WHEN len(geometry.coordinates) >= 2 THEN geometry.coordinates[1] END AS x,
         CASE WHEN len(geometry.coordinates) >= 2 THEN geometry.coordinates[2] END AS y
  FROM station_catalog
  QUALIFY row_number() OVER (PARTITION BY station_id, listed_on ORDER BY list_pos) = 1
)
"""

STATION_RELOCATION_REPORT_SQL = f"""
WITH {_DAILY_POSITIONS},
m AS (
  SELECT station_id, listed_on, lag(x) OVER w AS old_x, lag(y) OVER w AS old_y,
         x AS new_x, y AS new_y
  FROM daily WHERE x IS NOT NULL AND y IS NOT NULL
  WINDOW w AS (PARTITION BY station_id ORDER BY listed_on)
)
SELECT *, {_HAVERSINE.format(lon1="old_x", lat1="old_y", lon2="new_x", lat2="new_y")} AS moved_km
FROM m WHERE old_x IS NOT NULL AND (old_x <> new_x OR old_y <> new_y)
"""

STATION_LABEL_CONFLICTS_SQL = r"""
WITH l AS (
  SELECT DISTINCT station_id, station_label FROM station_catalog WHERE station_label IS NOT NULL
),
n AS (
  SELECT station_id, station_label,
         regexp_replace(regexp_replace(lower(nfc_normalize(station_label)), '^\s+|\s+$', '', 'g'),
                        '\s+', ' ', 'g') AS normal
  FROM l
)
SELECT station_id, count(*) AS n_exact, count(DISTINCT normal) AS n_normal,
       CASE WHEN count(DISTINCT normal) = 1 THEN 'cosmetic' ELSE 'renamed' END AS kind
FROM n GROUP BY station_id HAVING count(*) > 1
"""

STATION_DIMENSION_HISTORY_SQL = f"""
WITH {_DAILY_POSITIONS},
f AS (
  SELECT *, CASE WHEN lag(listed_on) OVER w IS NOT NULL
                  AND station_label IS NOT DISTINCT FROM lag(station_label) OVER w
                  AND coordinates IS NOT DISTINCT FROM lag(coordinates) OVER w
                 THEN 0 ELSE 1 END AS new_version
  FROM daily WINDOW w AS (PARTITION BY station_id ORDER BY listed_on)
),
v AS (
  SELECT *, sum(new_version) OVER (PARTITION BY station_id ORDER BY listed_on
                                   ROWS UNBOUNDED PRECEDING)::INTEGER AS version
  FROM f
)
SELECT station_id, version, station_label, coordinates, listed_on AS valid_from,
       CAST(lead(listed_on) OVER w - 1 AS DATE) AS valid_to,
       lead(listed_on) OVER w IS NULL AS is_current
FROM v WHERE new_version = 1
WINDOW w AS (PARTITION BY station_id ORDER BY version)
"""

SERIES_LISTING_CHANGES_SQL = """
WITH rec AS (
  SELECT * FROM station_details
  QUALIFY row_number() OVER (PARTITION BY station_id, fetched_on, page
                             ORDER BY fetched_at DESC) = 1
),
days AS (
  SELECT DISTINCT station_id, fetched_on FROM rec
),
d AS (
  SELECT station_id, fetched_on,
         lag(fetched_on) OVER (PARTITION BY station_id ORDER BY fetched_on) AS prev_day
  FROM days
),
m AS (
  SELECT DISTINCT station_id, fetched_on, unnest(timeseries).series_id AS sid FROM rec
),
cur AS (SELECT list(sid) AS s, station_id, fetched_on FROM m GROUP BY ALL),
sets AS (
  SELECT d.station_id, d.fetched_on, d.prev_day,
         coalesce(c.s, []) AS now_set, coalesce(p.s, []) AS prev_set
  FROM d LEFT JOIN cur c USING (station_id, fetched_on)
  LEFT JOIN cur p ON p.station_id = d.station_id AND p.fetched_on = d.prev_day
  WHERE d.prev_day IS NOT NULL
),
diff AS (
  SELECT station_id, fetched_on,
         list_sort(list_filter(now_set, lambda x: NOT list_contains(prev_set, x))) AS added,
         list_sort(list_filter(prev_set, lambda x: NOT list_contains(now_set, x))) AS removed
  FROM sets
)
SELECT * FROM diff WHERE len(added) > 0 OR len(removed) > 0
"""

_CURRENT_POSITIONS = f"""
{_DAILY_POSITIONS},
pos AS (
  SELECT station_id, x, y FROM daily
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY listed_on DESC) = 1
)
"""

STATION_NEAREST_NEIGHBORS_SQL = f"""
WITH {_CURRENT_POSITIONS},
p AS (SELECT * FROM pos WHERE x IS NOT NULL AND y IS NOT NULL),
d AS (
  SELECT a.station_id, b.station_id AS neighbor_id,
         {_HAVERSINE.format(lon1="a.x", lat1="a.y", lon2="b.x", lat2="b.y")} AS distance_km
  FROM p a JOIN p b ON a.station_id <> b.station_id
)
SELECT station_id,
       row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbor_id)::INTEGER
         AS rank,
       neighbor_id, distance_km
FROM d QUALIFY rank <= 3
"""

SPATIAL_IDW_ESTIMATE_SQL = f"""
WITH {_SAMPLES}, {_CURRENT_POSITIONS},
m AS (
  SELECT run_date, phenomenon_id, station_id, avg(value) AS mean_value
  FROM samples WHERE ok GROUP BY ALL
),
mp AS (
  SELECT m.*, p.x, p.y FROM m JOIN pos p USING (station_id)
  WHERE p.x IS NOT NULL AND p.y IS NOT NULL
),
pairs AS (
  SELECT a.run_date, a.phenomenon_id, a.station_id, b.mean_value AS nb,
         {_HAVERSINE.format(lon1="a.x", lat1="a.y", lon2="b.x", lat2="b.y")} AS d
  FROM mp a JOIN mp b ON a.run_date = b.run_date AND a.phenomenon_id = b.phenomenon_id
                      AND a.station_id <> b.station_id
),
agg AS (
  SELECT run_date, phenomenon_id, station_id, count(*) AS n,
         count(*) FILTER (WHERE d = 0) AS n0,
         avg(nb) FILTER (WHERE d = 0) AS zero_mean,
         sum(nb / (d * d)) FILTER (WHERE d > 0) / sum(1 / (d * d)) FILTER (WHERE d > 0) AS idw
  FROM pairs WHERE d <= 50 GROUP BY ALL
)
SELECT mp.run_date, mp.station_id, mp.phenomenon_id, mp.mean_value AS observed,
       CASE WHEN agg.n0 > 0 THEN agg.zero_mean ELSE agg.idw END AS estimate,
       coalesce(agg.n, 0) AS n_neighbors
FROM mp LEFT JOIN agg USING (run_date, phenomenon_id, station_id)
"""

# Clean rows of the current archive versions that parse.  Jobs over the whole
# archive leave out dates with a current body that does not.
_ARCHIVE = """
cur AS (
  SELECT * FROM raw_documents
  QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY landed_at DESC, version_id DESC) = 1
),
parsed AS (
  SELECT doc_key, substr(doc_key, 1, 10) AS key_date, try(json(body)) AS j FROM cur
),
failed AS (
  SELECT key_date FROM parsed GROUP BY key_date HAVING bool_or(j IS NULL)
),
elements AS (
  SELECT doc_key, key_date, j,
         unnest(json_extract(j, '$.properties.timeseries.values[*]')) AS v
  FROM parsed WHERE j IS NOT NULL
),
clean AS (
  SELECT TRY_CAST(json_extract_string(j, '$.geometry.coordinates[0]') AS DOUBLE) AS coordinate_x,
         TRY_CAST(json_extract_string(j, '$.geometry.coordinates[1]') AS DOUBLE) AS coordinate_y,
         TRY_CAST(json_extract_string(j, '$.geometry.coordinates[2]') AS DOUBLE) AS coordinate_z,
         json_extract_string(j, '$.properties.date') AS date,
         TRY_CAST(trim(json_extract_string(j, '$.properties.id')) AS BIGINT) AS station_id,
         json_extract_string(j, '$.properties.label') AS station_label,
         json_extract_string(j, '$.properties.timeseries.service.id') AS service_id,
         json_extract_string(j, '$.properties.timeseries.service.label') AS service_label,
         json_extract_string(j, '$.properties.timeseries.offering.id') AS offering_id,
         json_extract_string(j, '$.properties.timeseries.offering.label') AS offering_label,
         json_extract_string(j, '$.properties.timeseries.feature.id') AS feature_id,
         json_extract_string(j, '$.properties.timeseries.feature.label') AS feature_label,
         json_extract_string(j, '$.properties.timeseries.procedure.id') AS procedure_id,
         json_extract_string(j, '$.properties.timeseries.procedure.label') AS procedure_label,
         TRY_CAST(trim(json_extract_string(j, '$.properties.timeseries.phenomenon.id')) AS BIGINT)
           AS phenomenon_id,
         json_extract_string(j, '$.properties.timeseries.phenomenon.label') AS phenomenon_label,
         json_extract_string(j, '$.properties.timeseries.category.id') AS category_id,
         json_extract_string(j, '$.properties.timeseries.category.label') AS category_label,
         epoch_ms(CAST(json_extract(v, '$.timestamp') AS BIGINT)) AS datetime,
         TRY_CAST(json_extract_string(v, '$.value') AS DOUBLE) AS measurement_value,
         CAST(json_extract(v, '$.timestamp') AS BIGINT) AS measurement_timestamp,
         key_date
  FROM elements
)
"""

_ARCHIVE_DATE = "2024-02-26"

CLEAN_REBUILD_FROM_RAW_SQL = f"""
WITH {_ARCHIVE}
SELECT * EXCLUDE (key_date) FROM clean WHERE key_date NOT IN (SELECT key_date FROM failed)
"""

CLEAN_DAY_SQL = f"""
WITH {_ARCHIVE}
SELECT * EXCLUDE (key_date) FROM clean WHERE key_date = '{_ARCHIVE_DATE}'
"""

STATION_DAILY_AVG_SQL = f"""
WITH {_ARCHIVE}
SELECT date, phenomenon_id, phenomenon_label, coordinate_x, coordinate_y, station_label,
       station_id, avg(measurement_value) AS average_measurement
FROM clean WHERE key_date NOT IN (SELECT key_date FROM failed) GROUP BY ALL
"""

MART_DAY_SQL = f"""
WITH {_ARCHIVE}
SELECT phenomenon_id, phenomenon_label, coordinate_x, coordinate_y, station_label,
       station_id, avg(measurement_value) AS average_measurement
FROM clean WHERE key_date = '{_ARCHIVE_DATE}' GROUP BY ALL
"""

EGRESS_DAY_SQL = f"""
WITH {_ARCHIVE}
SELECT coordinate_x AS COORDINATE_X, coordinate_y AS COORDINATE_Y,
       station_label AS STATION_LABEL, phenomenon_label AS PHENOMENON_LABEL,
       CAST(NULL AS TIMESTAMP) AS DATETIME, avg(measurement_value) AS AVERAGE_MEASUREMENT,
       phenomenon_id AS PHENOMENON_ID, station_id AS STATION_ID
FROM clean WHERE key_date = '{_ARCHIVE_DATE}'
GROUP BY coordinate_x, coordinate_y, station_label, phenomenon_label, phenomenon_id, station_id
"""

RAW_DOCUMENT_VALIDATION_SQL = """
WITH cur AS (
  SELECT * FROM raw_documents
  QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY landed_at DESC, version_id DESC) = 1
),
p AS (SELECT doc_key, version_id, try(json(body)) AS j FROM cur),
r AS (
  SELECT doc_key, version_id,
         CASE WHEN j IS NULL THEN 'unparsable'
              WHEN json_extract_string(j, '$.properties.id') IS NULL
                OR json_extract_string(j, '$.properties.date') IS NULL
                OR json_extract_string(j, '$.properties.timeseries.phenomenon.id') IS NULL
                THEN 'missing_field'
              WHEN json_extract_string(j, '$.properties.date') <> substr(doc_key, 1, 10)
                THEN 'date_mismatch'
              WHEN NOT regexp_full_match(trim(json_extract_string(j, '$.properties.id')),
                                         '[+-]?[0-9]+') THEN 'bad_id' END AS reason
  FROM p
)
SELECT doc_key, version_id, reason IS NULL AS valid, reason FROM r
"""

# The ingest walk over every listed day, with each walked series' latest reply.
_WALK_ALL = """
entries_all AS (
  SELECT * FROM station_catalog
  QUALIFY row_number() OVER (PARTITION BY listed_on, list_pos ORDER BY station_id) = 1
),
rec_all AS (
  SELECT * FROM station_details
  QUALIFY row_number() OVER (PARTITION BY station_id, fetched_on, page
                             ORDER BY fetched_at DESC) = 1
),
rs_all AS (
  SELECT station_id, fetched_on, page, station_label, geometry, unnest(timeseries) AS ts,
         generate_subscripts(timeseries, 1) AS pos
  FROM rec_all
),
ser_all AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, fetched_on ORDER BY page, pos) - 1
              AS series_pos
  FROM rs_all
),
replies_all AS (
  SELECT * FROM series_fetches
  QUALIFY row_number() OVER (PARTITION BY series_id, run_date ORDER BY fetched_at DESC) = 1
),
walked AS (
  SELECT e.listed_on, e.list_pos, s.station_id, s.station_label, s.geometry, s.ts,
         s.series_pos, s.ts.series_id AS series_id,
         concat(strftime(e.listed_on, '%Y-%m-%d'), '/', s.ts.feature.id, '/',
                s.ts.category.id, '.json') AS doc_key,
         r.status, r.values, (r.series_id IS NOT NULL AND r.values IS NOT NULL) AS ok,
         date_diff('day', DATE '1970-01-01', e.listed_on)::BIGINT * 86400000 AS hi
  FROM entries_all e
  JOIN ser_all s ON s.station_id = e.station_id AND s.fetched_on = e.listed_on
  LEFT JOIN replies_all r ON r.series_id = TRY_CAST(trim(s.ts.series_id) AS BIGINT)
                         AND r.run_date = e.listed_on
)
"""

SERIES_WITHOUT_FETCH_SQL = f"""
WITH {_WALK_ALL}
SELECT DISTINCT listed_on AS run_date, station_id, series_id,
       CASE WHEN status IS NULL THEN 'no_reply' ELSE 'failed_reply' END AS reason,
       status AS last_status
FROM walked WHERE NOT ok
"""

KEY_COLLISION_REPORT_SQL = f"""
WITH {_WALK_ALL},
counted AS (
  SELECT *, CASE WHEN ok THEN len(list_filter(values, lambda x: x.timestamp
                                               BETWEEN hi - 82800000 AND hi)) ELSE 0 END AS n
  FROM walked
),
win AS (
  SELECT doc_key, series_id AS winner FROM counted
  QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY list_pos DESC, series_pos DESC) = 1
),
shared AS (
  SELECT listed_on, doc_key FROM counted GROUP BY ALL HAVING count(DISTINCT series_id) >= 2
),
losers AS (
  SELECT c.doc_key, c.series_id, max(c.n) AS n
  FROM counted c JOIN win w USING (doc_key) WHERE c.series_id <> w.winner GROUP BY ALL
)
SELECT s.listed_on AS run_date, s.doc_key, w.winner AS winner_series_id,
       list_sort(list(l.series_id)) AS lost_series, sum(l.n) AS lost_samples
FROM shared s JOIN win w USING (doc_key) JOIN losers l USING (doc_key)
GROUP BY s.listed_on, s.doc_key, w.winner
"""

_RANGE_DOCS = """
docs AS (
  SELECT * FROM walked
  WHERE listed_on BETWEEN DATE '{first}' AND DATE '{last}'
    AND listed_on NOT IN (SELECT listed_on FROM walked WHERE NOT ok)
  QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY list_pos DESC, series_pos DESC) = 1
),
published AS (
  SELECT strftime(listed_on, '%Y-%m-%d') AS date,
         geometry.coordinates[1] AS COORDINATE_X, geometry.coordinates[2] AS COORDINATE_Y,
         station_label AS STATION_LABEL, ts.phenomenon.label AS PHENOMENON_LABEL,
         CAST(NULL AS TIMESTAMP) AS DATETIME, avg(e.value) AS AVERAGE_MEASUREMENT,
         TRY_CAST(trim(ts.phenomenon.id) AS BIGINT) AS PHENOMENON_ID, station_id AS STATION_ID
  FROM (SELECT *, unnest(list_filter(values, lambda x: x.timestamp BETWEEN hi - 82800000 AND hi))
                    AS e
        FROM docs)
  GROUP BY 1, 2, 3, 4, 5, 8, 9
)
"""

DAILY_RANGE_RUN_SQL = f"""
WITH {_WALK_ALL}, {_RANGE_DOCS.format(first="2024-03-01", last="2024-04-30")}
SELECT * FROM published
"""

RANGE_RUN_RESUME_SQL = DAILY_RANGE_RUN_SQL

INGEST_DAY_SQL = f"""
WITH {_WALK_ALL},
docs AS (
  SELECT * FROM walked WHERE listed_on = DATE '{_RUN_DATE}'
  QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY list_pos DESC, series_pos DESC) = 1
)
SELECT doc_key, '{_RUN_DATE}' AS date, CAST(station_id AS VARCHAR) AS station_id, station_label,
       geometry.coordinates AS coordinates, series_id, ts.service AS service,
       ts.offering AS offering, ts.feature AS feature, ts.procedure AS procedure,
       ts.phenomenon AS phenomenon, ts.category AS category,
       list_filter(values, lambda x: x.timestamp BETWEEN hi - 82800000 AND hi) AS values
FROM docs
"""

WAREHOUSE_MERGE_DAILY_SQL = f"""
WITH {_WALK_ALL}, {_RANGE_DOCS.format(first="2024-03-01", last="2024-04-30")},
source AS (
  SELECT CAST(date AS DATE) AS date, STATION_ID AS station_id, PHENOMENON_ID AS phenomenon_id,
         STATION_LABEL AS station_label, PHENOMENON_LABEL AS phenomenon_label,
         COORDINATE_X AS coordinate_x, COORDINATE_Y AS coordinate_y,
         AVERAGE_MEASUREMENT AS average_measurement,
         TIMESTAMP '2024-05-01 00:00:00' AS loaded_at
  FROM published
),
target AS (
  SELECT date, station_id, phenomenon_id, station_label, phenomenon_label, coordinate_x,
         coordinate_y, average_measurement, loaded_at
  FROM published_daily_avg
  QUALIFY row_number() OVER (PARTITION BY date, station_id, phenomenon_id, station_label,
                             phenomenon_label, coordinate_x, coordinate_y
                             ORDER BY loaded_at DESC) = 1
)
SELECT * FROM target t WHERE NOT EXISTS (
  SELECT 1 FROM source s
  WHERE s.date IS NOT DISTINCT FROM t.date AND s.station_id IS NOT DISTINCT FROM t.station_id
    AND s.phenomenon_id IS NOT DISTINCT FROM t.phenomenon_id
    AND s.station_label IS NOT DISTINCT FROM t.station_label
    AND s.phenomenon_label IS NOT DISTINCT FROM t.phenomenon_label
    AND s.coordinate_x IS NOT DISTINCT FROM t.coordinate_x
    AND s.coordinate_y IS NOT DISTINCT FROM t.coordinate_y)
UNION ALL
SELECT * FROM source
"""

PUBLISHED_VS_RECOMPUTED_DIFF_SQL = f"""
WITH {_SAMPLES},
pub AS (
  SELECT date, station_id, phenomenon_id, average_measurement AS published_avg
  FROM published_daily_avg WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-04-30'
  QUALIFY row_number() OVER (PARTITION BY date, station_id, phenomenon_id
                             ORDER BY loaded_at DESC) = 1
),
rec AS (
  SELECT run_date AS date, station_id, phenomenon_id,
         avg(value) FILTER (WHERE ok) AS recomputed_avg
  FROM samples WHERE run_date BETWEEN DATE '2024-03-01' AND DATE '2024-04-30'
  GROUP BY ALL
)
SELECT coalesce(p.date, r.date) AS date, coalesce(p.station_id, r.station_id) AS station_id,
       coalesce(p.phenomenon_id, r.phenomenon_id) AS phenomenon_id,
       p.published_avg, r.recomputed_avg,
       CASE WHEN p.date IS NULL THEN 'missing_published'
            WHEN r.date IS NULL THEN 'missing_recomputed'
            WHEN p.published_avg IS NULL AND r.recomputed_avg IS NULL THEN 'match'
            WHEN abs(p.published_avg - r.recomputed_avg)
                 <= 1e-6 * greatest(1.0, abs(r.recomputed_avg)) THEN 'match'
            ELSE 'differs' END AS status
FROM pub p FULL OUTER JOIN rec r
  ON p.date = r.date AND p.station_id = r.station_id AND p.phenomenon_id = r.phenomenon_id
"""

FETCH_STATUS_DAILY_SQL = """
WITH s AS (
  SELECT run_date, series_id, count(*) AS n,
         count(*) FILTER (WHERE values IS NULL) AS failed,
         count(*) FILTER (WHERE values IS NOT NULL) AS served
  FROM series_fetches GROUP BY ALL
)
SELECT run_date, sum(n) AS n_replies, count(*) AS n_series, sum(failed) AS n_failed_replies,
       count(*) FILTER (WHERE n > 1) AS n_retried_series,
       count(*) FILTER (WHERE served = 0) AS n_unserved_series
FROM s GROUP BY run_date
"""

SERIES_REVISION_REPORT_SQL = """
WITH served AS (SELECT * FROM series_fetches WHERE values IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, run_date ORDER BY fetched_at) AS r1,
            row_number() OVER (PARTITION BY series_id, run_date ORDER BY fetched_at DESC) AS r2,
         date_diff('day', DATE '1970-01-01', run_date)::BIGINT * 86400000 AS hi
  FROM served
),
el AS (
  SELECT series_id, run_date, fetched_at, r1, r2, u.s.timestamp AS ts, u.s.value AS v, u.pos
  FROM (SELECT *, unnest(values) AS s, generate_subscripts(values, 1) AS pos FROM ranked) u
  WHERE u.s.timestamp BETWEEN hi - 82800000 AND hi
  QUALIFY row_number() OVER (PARTITION BY series_id, run_date, fetched_at, u.s.timestamp
                             ORDER BY pos DESC) = 1
),
f AS (SELECT * FROM ranked WHERE r1 = 1),
l AS (SELECT * FROM ranked WHERE r2 = 1),
pairs AS (
  SELECT f.series_id, f.run_date, f.fetched_at AS first_fetched_at,
         l.fetched_at AS last_fetched_at
  FROM f JOIN l USING (series_id, run_date) WHERE f.fetched_at < l.fetched_at
),
cmp AS (
  SELECT p.*, a.v AS a, b.v AS b
  FROM pairs p
  JOIN el a ON a.series_id = p.series_id AND a.run_date = p.run_date
           AND a.fetched_at = p.first_fetched_at
  JOIN el b ON b.series_id = p.series_id AND b.run_date = p.run_date
           AND b.fetched_at = p.last_fetched_at AND b.ts = a.ts
)
SELECT p.series_id, p.run_date, p.first_fetched_at, p.last_fetched_at,
       count(c.series_id) AS n_compared,
       count(*) FILTER (WHERE c.series_id IS NOT NULL AND c.a IS DISTINCT FROM c.b
                        AND NOT coalesce(isnan(c.a) AND isnan(c.b), false)) AS n_revised,
       max(abs(c.b - c.a)) FILTER (WHERE c.a IS NOT NULL AND c.b IS NOT NULL
                                   AND NOT isnan(c.a) AND NOT isnan(c.b)) AS max_abs_revision
FROM pairs p LEFT JOIN cmp c USING (series_id, run_date, first_fetched_at, last_fetched_at)
GROUP BY ALL
"""

STATION_HOUR_WIDE_EXPORT_SQL = f"""
WITH {_SAMPLES}
SELECT run_date, station_id, sample_ts,
       avg(value) FILTER (WHERE phenomenon_id = 5) AS pm10,
       avg(value) FILTER (WHERE phenomenon_id = 6001) AS pm25,
       avg(value) FILTER (WHERE phenomenon_id = 8) AS no2,
       avg(value) FILTER (WHERE phenomenon_id = 71) AS co2,
       avg(value) FILTER (WHERE phenomenon_id = 1) AS so2
FROM samples WHERE ok AND phenomenon_id IN (5, 6001, 8, 71, 1)
GROUP BY ALL
"""

VALIDATED_DAILY_AVG_SQL = f"""
WITH {_SAMPLES},
verdicts AS (
  SELECT series_id, sample_ts, is_invalid = 1 AS rejected FROM validation_flags
  QUALIFY row_number() OVER (PARTITION BY series_id, sample_ts ORDER BY flagged_at DESC) = 1
)
SELECT run_date, station_id, phenomenon_id, count(*) AS n_values,
       count(*) FILTER (WHERE coalesce(rejected, false)) AS n_rejected,
       avg(value) AS provisional_mean, avg(value) FILTER (WHERE NOT coalesce(rejected, false)) AS validated_mean
FROM samples LEFT JOIN verdicts USING (series_id, sample_ts)
WHERE ok GROUP BY ALL
"""
