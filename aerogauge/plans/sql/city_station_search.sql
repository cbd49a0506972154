-- city_station_search: DuckDB statement over the input tables, giving the same rows as the Spark job.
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
SELECT station, CAST(row_number() OVER (ORDER BY station) AS INTEGER) AS rank
FROM (SELECT DISTINCT station FROM snap WHERE station IS NOT NULL AND contains(lower(city), 'varunagar'))
