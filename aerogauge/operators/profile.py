"""Profiles of the feed's polls and of the sensor catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogauge import rules
from aerogauge.functions.parse import feed_time, hours_between, py_strip
from aerogauge.operators.latest import ranked, top_ranked
from aerogauge.schemas import RAW_FIELDS


def _aged(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records with the age of their reading at the poll's start, in hours."""
    t = feed_time(F.col("last_update"))
    return records.join(starts, "poll_id").withColumn("age", hours_between(F.col("poll_start"), t))


def feed_freshness(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Per poll: parsed and unparseable counts, newest, median and oldest age.

    The median is the element at index n div 2 of the ascending ages: a
    discrete percentile over descending order picks exactly that element.
    """
    return (
        _aged(records, starts)
        .groupBy("poll_id")
        .agg(
            F.count("age").alias("parsed"),
            F.count_if(F.col("age").isNull()).alias("unparseable"),
            F.min("age").alias("newest_hours"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY age DESC)").alias("median_hours"),
            (F.max("age") / 24).alias("oldest_days"),
        )
    )


def freshness_histogram(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Per poll, parsed records in five age buckets, zero-filled."""
    age = F.col("age")
    bucket = None
    for upper, name in rules.AGE_BUCKETS:
        bucket = F.when(age < upper, name) if bucket is None else bucket.when(age < upper, name)
    bucket = F.when(age.isNotNull(), bucket.otherwise(rules.AGE_TOP_BUCKET))
    names = [name for _, name in rules.AGE_BUCKETS] + [rules.AGE_TOP_BUCKET]
    counts = (
        _aged(records, starts)
        .withColumn("bucket", bucket)
        .groupBy("poll_id")
        .agg(F.count("age").alias("parsed"), *[F.count_if(F.col("bucket") == n).alias(f"_b{i}") for i, n in enumerate(names)])
    )
    cells = F.array(*[F.struct(F.lit(n).alias("bucket"), F.col(f"_b{i}").alias("n")) for i, n in enumerate(names)])
    return counts.select("poll_id", "parsed", F.inline(cells)).select(
        "poll_id",
        "bucket",
        F.col("n").cast("bigint"),
        F.when(F.col("parsed") > 0, 100.0 * F.col("n") / F.col("parsed")).alias("pct"),
    )


def feed_profile(records: DataFrame) -> DataFrame:
    """Per poll: rows, distinct (station, city), rows with coordinate text, missing averages."""
    def present(c: str) -> F.Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    avg = F.upper(py_strip(F.col("avg_value")))
    na = F.col("avg_value").isNull() | avg.isin("NA", "", "NONE")
    agg = records.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("station", "city")).alias("stations"),
        F.count_if(present("latitude") & present("longitude")).alias("with_geo"),
        F.count_if(na).alias("na_avg"),
    )
    return agg.withColumn("pct_na_avg", 100.0 * F.col("na_avg") / F.col("rows"))


def pollutant_counts(records: DataFrame) -> DataFrame:
    """Per poll, raw rows per pollutant id as written."""
    return records.groupBy("poll_id", "pollutant_id").agg(F.count(F.lit(1)).alias("n"))


def feed_fields(records: DataFrame) -> DataFrame:
    """Per field of the raw record: rows where it is present, and all rows."""
    names = sorted(RAW_FIELDS)
    agg = records.agg(F.count(F.lit(1)).alias("records"), *[F.count(F.col(f)).alias(f"_f_{f}") for f in names])
    cells = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f"_f_{f}").alias("present"), F.lit(i + 1).alias("rank"))
            for i, f in enumerate(names)
        ]
    )
    return agg.select("records", F.inline(cells)).select(
        "field", F.col("present").cast("bigint"), F.col("records").cast("bigint"), F.col("rank").cast("int")
    )


def city_station_search(records: DataFrame, term: str) -> DataFrame:
    """Distinct stations whose city contains the term, ignoring case, ranked by name."""
    hits = (
        records.where(F.col("station").isNotNull() & F.lower(F.col("city")).contains(term.lower()))
        .select("station")
        .distinct()
    )
    return ranked(hits, [F.col("station").asc()]).select("station", "rank")


def _index_parameters() -> F.Column:
    names = F.array(*[F.lit(n) for n in rules.CATALOGUE_INDEX_PARAMETERS])
    return F.filter("parameters", lambda p: F.array_contains(names, p))


def station_census(flat: DataFrame) -> DataFrame:
    """Catalogue census: coordinates, last-seen time, index capability, duplicate sensors."""
    a = _index_parameters()
    distinct_a = F.array_distinct(a)
    capable = (F.size(distinct_a) >= 3) & (F.array_contains(a, "pm25") | F.array_contains(a, "pm10"))
    counts = flat.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("with_coords"),
        F.count_if(F.col("last_seen").isNotNull() & (F.col("last_seen") != "")).alias("with_last_seen"),
        F.count_if(capable).alias("aqi_capable"),
        F.count_if(F.size(a) > F.size(distinct_a)).alias("duplicate_sensors"),
    )
    cols = [F.col("total").cast("bigint")]
    for c in ("with_coords", "with_last_seen", "aqi_capable", "duplicate_sensors"):
        cols += [F.col(c).cast("bigint"), (100.0 * F.col(c) / F.col("total")).alias(f"pct_{c}")]
    return counts.select(*cols)


def census_by_pollutant(flat: DataFrame) -> DataFrame:
    """Locations measuring each of the eight index pollutants, zero-filled."""
    names = sorted(rules.CATALOGUE_INDEX_PARAMETERS)
    agg = flat.agg(*[F.count_if(F.array_contains("parameters", n)).alias(f"_p_{n}") for n in names])
    cells = F.array(
        *[
            F.struct(F.lit(n).alias("pollutant"), F.col(f"_p_{n}").alias("stations"), F.lit(i + 1).alias("rank"))
            for i, n in enumerate(names)
        ]
    )
    return agg.select(F.inline(cells)).select(
        "pollutant", F.col("stations").cast("bigint"), F.col("rank").cast("int")
    )


def top_providers(locations: DataFrame, k: int = 8) -> DataFrame:
    """The k providers with the most catalogue locations; '?' when a
    document has no provider at all."""
    key = F.when(F.col("provider").isNull(), F.lit("?")).otherwise(F.col("provider.name"))
    counts = locations.groupBy(key.alias("provider")).agg(F.count(F.lit(1)).alias("stations"))
    order = [F.col("stations").desc(), F.col("provider").asc_nulls_last()]
    return top_ranked(counts, order, k).select("rank", "provider", "stations")
