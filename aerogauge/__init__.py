"""aerogauge: air-quality sensor analytics on Apache Spark.

Batch and streaming jobs over an hourly feed of pollutant sub-indices:
validation and deduplication of raw readings, the hourly air quality index
per station, 24-hour completeness, frozen-sensor and implausible-jump
detection, nearest-station lookups, feed and catalogue profiling, and
idempotent upserts of the result tables.
"""

__version__ = "0.1.0"
