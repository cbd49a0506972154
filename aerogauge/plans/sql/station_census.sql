-- station_census: DuckDB statement over the input tables, giving the same rows as the Spark job.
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
SELECT count(*) AS total,
       count_if(latitude IS NOT NULL AND longitude IS NOT NULL) AS with_coords, 100.0 * count_if(latitude IS NOT NULL AND longitude IS NOT NULL) / count(*) AS pct_with_coords,
       count_if(last_seen IS NOT NULL AND last_seen <> '') AS with_last_seen, 100.0 * count_if(last_seen IS NOT NULL AND last_seen <> '') / count(*) AS pct_with_last_seen,
       count_if(len(list_distinct(a)) >= 3 AND (list_contains(a, 'pm25') OR list_contains(a, 'pm10'))) AS aqi_capable, 100.0 * count_if(len(list_distinct(a)) >= 3 AND (list_contains(a, 'pm25') OR list_contains(a, 'pm10'))) / count(*) AS pct_aqi_capable,
       count_if(len(a) > len(list_distinct(a))) AS duplicate_sensors, 100.0 * count_if(len(a) > len(list_distinct(a))) / count(*) AS pct_duplicate_sensors
FROM flat_a
