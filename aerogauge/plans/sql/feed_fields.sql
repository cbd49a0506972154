-- feed_fields: DuckDB statement over the input tables, giving the same rows as the Spark job.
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
SELECT 'avg_value' AS field, count(avg_value) AS present, count(*) AS records, 1 AS rank FROM snap
UNION ALL
SELECT 'city' AS field, count(city) AS present, count(*) AS records, 2 AS rank FROM snap
UNION ALL
SELECT 'country' AS field, count(country) AS present, count(*) AS records, 3 AS rank FROM snap
UNION ALL
SELECT 'last_update' AS field, count(last_update) AS present, count(*) AS records, 4 AS rank FROM snap
UNION ALL
SELECT 'latitude' AS field, count(latitude) AS present, count(*) AS records, 5 AS rank FROM snap
UNION ALL
SELECT 'longitude' AS field, count(longitude) AS present, count(*) AS records, 6 AS rank FROM snap
UNION ALL
SELECT 'max_value' AS field, count(max_value) AS present, count(*) AS records, 7 AS rank FROM snap
UNION ALL
SELECT 'min_value' AS field, count(min_value) AS present, count(*) AS records, 8 AS rank FROM snap
UNION ALL
SELECT 'pollutant_id' AS field, count(pollutant_id) AS present, count(*) AS records, 9 AS rank FROM snap
UNION ALL
SELECT 'state' AS field, count(state) AS present, count(*) AS records, 10 AS rank FROM snap
UNION ALL
SELECT 'station' AS field, count(station) AS present, count(*) AS records, 11 AS rank FROM snap
