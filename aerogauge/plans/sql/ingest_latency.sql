-- ingest_latency: DuckDB statement over the input tables, giving the same rows as the Spark job.
WITH marked AS (
    SELECT *,
           CASE WHEN raw IS NULL AND source IS NULL AND schema_version IS NULL THEN 'undecodable'
                WHEN raw IS NULL OR coalesce(trim(raw.station, chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') = '' OR coalesce(trim(raw.pollutant_id, chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') = ''
                     OR event_time IS NULL OR event_time = '' THEN 'missing_identity'
                WHEN CASE WHEN regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}(?::[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$') THEN timezone('UTC', TRY_CAST(event_time AS TIMESTAMPTZ)) END IS NULL THEN 'bad_event_time'
                WHEN ingested_at IS NULL OR CASE WHEN regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}(?::[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$') THEN timezone('UTC', TRY_CAST(ingested_at AS TIMESTAMPTZ)) END IS NULL THEN 'bad_ingested_at' END AS reason
    FROM envelopes
),
texts AS (
    SELECT log_offset, event_time, ingested_at, raw.city AS city, raw.state AS state,
           trim(raw.station, chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS station, trim(raw.pollutant_id, chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS pollutant,
           trim(raw.min_value, chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS t_min, trim(raw.max_value, chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS t_max, trim(raw.avg_value, chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS t_avg,
           trim(raw.latitude, chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS t_lat, trim(raw.longitude, chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS t_lon
    FROM marked WHERE reason IS NULL
),
nums AS (
    SELECT *, CASE WHEN t_min IS NULL OR t_min = '' OR upper(t_min) = 'NA' THEN NULL WHEN regexp_matches(t_min, '^[+-]?(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?$') THEN TRY_CAST(replace(t_min, '_', '') AS DOUBLE) WHEN regexp_matches(t_min, '(?i)^[+-]?(?:inf|infinity|nan)$') THEN CASE WHEN lower(ltrim(t_min, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN starts_with(t_min, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS mn, CASE WHEN t_max IS NULL OR t_max = '' OR upper(t_max) = 'NA' THEN NULL WHEN regexp_matches(t_max, '^[+-]?(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?$') THEN TRY_CAST(replace(t_max, '_', '') AS DOUBLE) WHEN regexp_matches(t_max, '(?i)^[+-]?(?:inf|infinity|nan)$') THEN CASE WHEN lower(ltrim(t_max, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN starts_with(t_max, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS mx, CASE WHEN t_avg IS NULL OR t_avg = '' OR upper(t_avg) = 'NA' THEN NULL WHEN regexp_matches(t_avg, '^[+-]?(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?$') THEN TRY_CAST(replace(t_avg, '_', '') AS DOUBLE) WHEN regexp_matches(t_avg, '(?i)^[+-]?(?:inf|infinity|nan)$') THEN CASE WHEN lower(ltrim(t_avg, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN starts_with(t_avg, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS av,
           CASE WHEN t_lat IS NULL OR t_lat = '' OR upper(t_lat) = 'NA' THEN NULL WHEN regexp_matches(t_lat, '^[+-]?(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?$') THEN TRY_CAST(replace(t_lat, '_', '') AS DOUBLE) WHEN regexp_matches(t_lat, '(?i)^[+-]?(?:inf|infinity|nan)$') THEN CASE WHEN lower(ltrim(t_lat, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN starts_with(t_lat, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS la, CASE WHEN t_lon IS NULL OR t_lon = '' OR upper(t_lon) = 'NA' THEN NULL WHEN regexp_matches(t_lon, '^[+-]?(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?$') THEN TRY_CAST(replace(t_lon, '_', '') AS DOUBLE) WHEN regexp_matches(t_lon, '(?i)^[+-]?(?:inf|infinity|nan)$') THEN CASE WHEN lower(ltrim(t_lon, '+-')) = 'nan' THEN 'nan'::DOUBLE WHEN starts_with(t_lon, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS lo
    FROM texts
),
checks AS (
    SELECT *,
           av IS NOT NULL AND (isnan(av) OR av < 0 OR av > 500) AS out_of_range,
           mn IS NOT NULL AND mx IS NOT NULL AND NOT isnan(mn) AND NOT isnan(mx) AND mn > mx AS min_gt_max,
           la IS NULL OR lo IS NULL OR isnan(la) OR isnan(lo) OR NOT (la BETWEEN -90 AND 90) OR NOT (lo BETWEEN -180 AND 180) AS bad_coords
    FROM nums
),
nulled AS (
    SELECT *, CASE WHEN NOT out_of_range THEN av END AS av2,
           CASE WHEN NOT min_gt_max THEN mn END AS mn2, CASE WHEN NOT min_gt_max THEN mx END AS mx2
    FROM checks
),
validated AS (
    SELECT log_offset, station, pollutant, CASE WHEN regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}(?::[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$') THEN timezone('UTC', TRY_CAST(event_time AS TIMESTAMPTZ)) END AS event_time, city, state,
           CASE WHEN NOT bad_coords THEN la END AS latitude, CASE WHEN NOT bad_coords THEN lo END AS longitude,
           mn2 AS sub_index_min, mx2 AS sub_index_max, av2 AS sub_index_avg,
           list_filter([
               CASE WHEN pollutant NOT IN ('PM2.5', 'PM10', 'NO2', 'SO2', 'CO', 'OZONE', 'NH3') THEN 'UNKNOWN_POLLUTANT' END,
               CASE WHEN av IS NULL THEN CASE WHEN t_avg IS NULL OR t_avg = '' OR upper(t_avg) = 'NA' THEN 'NA' ELSE 'UNPARSEABLE' END END,
               CASE WHEN out_of_range THEN 'OUT_OF_INDEX_RANGE' END,
               CASE WHEN min_gt_max THEN 'MIN_GT_MAX' END,
               CASE WHEN av2 IS NOT NULL AND mn2 IS NOT NULL AND mx2 IS NOT NULL
                         AND NOT (NOT isnan(mn2) AND mn2 <= av2 AND NOT isnan(mx2) AND av2 <= mx2) THEN 'AVG_OUT_OF_RANGE' END,
               CASE WHEN bad_coords THEN 'BAD_COORDINATES' END
           ], lambda f: f IS NOT NULL) AS quality_flags,
           CASE WHEN regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}(?::[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$') THEN timezone('UTC', TRY_CAST(ingested_at AS TIMESTAMPTZ)) END AS ingested_at
    FROM nulled
),
stored AS (
    SELECT * FROM validated
    QUALIFY row_number() OVER (PARTITION BY station, pollutant, event_time ORDER BY log_offset) = 1
),
lat AS (SELECT pollutant, (epoch_us(ingested_at) - epoch_us(event_time)) / 60000000.0 AS latency FROM stored)
SELECT pollutant, count(*) AS readings, min(latency) AS min_minutes, avg(latency) AS avg_minutes, max(latency) AS max_minutes
FROM lat GROUP BY ROLLUP (pollutant)
