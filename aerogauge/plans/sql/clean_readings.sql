-- clean_readings: DuckDB statement over the input tables, giving the same rows as the Spark job.
WITH clean_raw AS (
    SELECT log_offset, log_time,
           raw.station AS station, raw.pollutant_id AS pollutant, raw.city AS city, raw.state AS state,
           TRY_CAST(NULLIF(regexp_extract(raw.latitude, '^[\x00-\x20]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1), '') AS DOUBLE) AS latitude,
           TRY_CAST(NULLIF(regexp_extract(raw.longitude, '^[\x00-\x20]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1), '') AS DOUBLE) AS longitude,
           TRY_CAST(NULLIF(regexp_extract(raw.avg_value, '^[\x00-\x20]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*$', 1), '') AS DOUBLE) AS avg_num,
           try_strptime(substr(event_time, 1, 19), '%Y-%m-%dT%H:%M:%S') AS ts
    FROM envelopes
    WHERE raw.station IS NOT NULL AND raw.pollutant_id IS NOT NULL
),
clean AS (
    SELECT log_offset, log_time, station, pollutant, city, state, latitude, longitude,
           CASE WHEN avg_num BETWEEN 0 AND 500 THEN avg_num END AS idx, ts
    FROM clean_raw
    WHERE ts IS NOT NULL
)
SELECT log_offset, station, pollutant, city, state, latitude, longitude, idx, ts FROM clean
