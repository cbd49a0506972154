-- validate_points: DuckDB statement over the input tables, giving the same rows as the Spark job.
WITH checked AS (
    SELECT point_id, coalesce(lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
         AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS good_point,
           max_results IS NULL OR max_results BETWEEN 1 AND 10 AS good_k
    FROM query_points
)
SELECT point_id, good_point AND good_k AS accepted,
       CASE WHEN NOT good_point THEN 'bad_coordinates' WHEN NOT good_k THEN 'bad_limit' END AS reason
FROM checked
