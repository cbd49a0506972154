-- feed_freshness: DuckDB statement over the input tables, giving the same rows as the Spark job.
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
unused_firsts AS (
    SELECT s.*, st.poll_start FROM snap s JOIN starts st USING (poll_id)
    QUALIFY row_number() OVER (PARTITION BY station, pollutant_id, last_update
                               ORDER BY poll_start, poll_id, page_offset, position) = 1
),
aged AS (
    SELECT s.poll_id, (epoch_us(st.poll_start) - epoch_us(CASE WHEN regexp_matches(last_update, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') THEN try_strptime(last_update, '%d-%m-%Y %H:%M:%S') - INTERVAL 330 MINUTE END)) / 3600000000.0 AS age
    FROM snap s JOIN starts st USING (poll_id)
)
SELECT poll_id, count(age) AS parsed, count_if(age IS NULL) AS unparseable, min(age) AS newest_hours,
       list_sort(list(age) FILTER (WHERE age IS NOT NULL))[count(age) // 2 + 1] AS median_hours,
       max(age) / 24 AS oldest_days
FROM aged GROUP BY poll_id
