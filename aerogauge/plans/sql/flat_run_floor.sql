-- flat_run_floor: DuckDB statement over the input tables, giving the same rows as the Spark job.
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
),
series AS (
    SELECT station, pollutant, ts, max(idx) AS idx FROM clean WHERE idx IS NOT NULL GROUP BY station, pollutant, ts
),
jumps AS (
    SELECT station, pollutant, ts AS hour_ts, idx,
           lag(idx) OVER w AS prev_idx,
           lag(ts) OVER w AS prev_hour_ts,
           idx - lag(idx) OVER w AS jump,
           coalesce(lag(idx) OVER w IS NOT NULL
                    AND floor((epoch(ts) - epoch(lag(ts) OVER w)) / 60) <= 120
                    AND abs(idx - lag(idx) OVER w) > 150, false) AS implausible
    FROM series
    WINDOW w AS (PARTITION BY station, pollutant ORDER BY ts)
),
flats AS (
    SELECT station, pollutant, ts, idx,
           CAST(count(*) OVER r AS INTEGER) AS readings_6h,
           count(*) OVER r >= 5 AND min(idx) OVER r = max(idx) OVER r AS flat
    FROM series
    WINDOW r AS (PARTITION BY station, pollutant ORDER BY ts
                 RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND CURRENT ROW)
),
stuck AS (
    SELECT station, pollutant, ts AS hour_ts, idx, readings_6h, flat AND idx >= 20 AS stuck FROM flats
)
SELECT count_if(flat) AS flat_rows, count_if(flat AND idx < 20) AS below_20,
       CASE WHEN count_if(flat) > 0 THEN count_if(flat AND idx < 20) / count_if(flat) END AS share_below_20
FROM flats
