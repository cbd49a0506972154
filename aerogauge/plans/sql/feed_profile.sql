-- feed_profile: DuckDB statement over the input tables, giving the same rows as the Spark job.
WITH pages_d AS (
    SELECT DISTINCT ON (poll_id, page_offset, fetched_at) * FROM feed_pages
),
snap AS (
    SELECT poll_id, page_offset, CAST(pos - 1 AS INTEGER) AS position, timezone('UTC', fetched_at) AS fetched_at,
           rec.station AS station, rec.pollutant_id AS pollutant_id, rec.city AS city, rec.state AS state, rec.latitude AS latitude, rec.longitude AS longitude, rec.min_value AS min_value, rec.max_value AS max_value, rec.avg_value AS avg_value, rec.last_update AS last_update, rec.country AS country
    FROM (SELECT poll_id, page_offset, fetched_at, unnest(records) AS rec, generate_subscripts(records, 1) AS pos
          FROM pages_d)
),
starts AS (
    SELECT poll_id, timezone('UTC', min(fetched_at)) AS poll_start FROM pages_d GROUP BY poll_id
)
SELECT poll_id, count(*) AS rows, count(DISTINCT {'s': station, 'c': city}) AS stations,
       count_if(latitude IS NOT NULL AND latitude <> '' AND longitude IS NOT NULL AND longitude <> '') AS with_geo,
       count_if(avg_value IS NULL OR upper(trim(avg_value, chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) IN ('NA', '', 'NONE')) AS na_avg,
       100.0 * count_if(avg_value IS NULL OR upper(trim(avg_value, chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) IN ('NA', '', 'NONE')) / count(*) AS pct_na_avg
FROM snap GROUP BY poll_id
