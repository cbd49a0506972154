-- ingest_counts: DuckDB statement over the input tables, giving the same rows as the Spark job.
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
),
firsts AS (
    SELECT s.*, st.poll_start FROM snap s JOIN starts st USING (poll_id)
    QUALIFY row_number() OVER (PARTITION BY station, pollutant_id, last_update
                               ORDER BY poll_start, poll_id, page_offset, position) = 1
)
SELECT p.poll_id, coalesce(f.n, 0) AS fetched, coalesce(u.n, 0) AS published,
       coalesce(f.n, 0) - coalesce(u.n, 0) AS skipped
FROM (SELECT DISTINCT poll_id FROM pages_d) p
LEFT JOIN (SELECT poll_id, count(*) AS n FROM snap GROUP BY poll_id) f USING (poll_id)
LEFT JOIN (SELECT poll_id, count(*) AS n FROM firsts GROUP BY poll_id) u USING (poll_id)
