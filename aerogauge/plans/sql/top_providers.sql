-- top_providers: DuckDB statement over the input tables, giving the same rows as the Spark job.
WITH keyed AS (
    SELECT CASE WHEN provider IS NULL THEN '?' ELSE provider.name END AS provider FROM station_catalogue
),
counted AS (SELECT provider, count(*) AS stations FROM keyed GROUP BY provider)
SELECT CAST(row_number() OVER (ORDER BY stations DESC, provider NULLS LAST) AS INTEGER) AS rank, provider, stations
FROM counted QUALIFY rank <= 8
