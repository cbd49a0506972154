-- catalogue_scan: DuckDB statement over the input tables, giving the same rows as the Spark job.
WITH flat AS (
    SELECT id, name, coordinates.latitude AS latitude, coordinates.longitude AS longitude, provider.name AS provider,
           datetimeLast AS last_seen,
           CASE WHEN sensors IS NULL THEN []::VARCHAR[] ELSE list_transform(sensors, lambda s: s.parameter.name) END AS parameters
    FROM station_catalogue
),
flat_a AS (
    SELECT *, list_filter(parameters, lambda p: list_contains(['pm25', 'pm10', 'no2', 'so2', 'co', 'o3', 'nh3', 'pb'], p)) AS a
    FROM flat
)
SELECT * FROM flat
