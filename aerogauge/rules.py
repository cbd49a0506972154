"""The domain rules: pollutant names, index bands and thresholds.

Every value here must stay as stated; results are defined by them.
"""

from __future__ import annotations

from dataclasses import dataclass

# The seven pollutants the feed reports sub-indices for, as the feed writes them.
KNOWN_POLLUTANTS = ("PM2.5", "PM10", "NO2", "SO2", "CO", "OZONE", "NH3")

# Hourly-table column for each pollutant, in column order.
POLLUTANT_COLUMNS = (
    ("pm25", "PM2.5"),
    ("pm10", "PM10"),
    ("no2", "NO2"),
    ("so2", "SO2"),
    ("co", "CO"),
    ("o3", "OZONE"),
    ("nh3", "NH3"),
)

# Labels used when the hourly columns are unpivoted into one row per pollutant.
BAND_LABELS = (
    ("pm25", "PM2.5"),
    ("pm10", "PM10"),
    ("no2", "NO2"),
    ("so2", "SO2"),
    ("co", "CO"),
    ("o3", "O3"),
    ("nh3", "NH3"),
)

# When several pollutants share the worst sub-index, the dominant one is the
# first in this order.
DOMINANT_ORDER = ("PM2.5", "PM10", "OZONE", "NO2", "SO2", "CO", "NH3")

# Index bands: upper bound (inclusive) and name; above the last bound is Severe.
INDEX_BANDS = (
    (50.0, "Good"),
    (100.0, "Satisfactory"),
    (200.0, "Moderate"),
    (300.0, "Poor"),
    (400.0, "Very Poor"),
)
TOP_BAND = "Severe"

# A sub-index is defined on [0, 500].
SUB_INDEX_MIN = 0.0
SUB_INDEX_MAX = 500.0

# Pollutant parameter names of the sensor catalogue that count toward an index.
CATALOGUE_INDEX_PARAMETERS = ("pm25", "pm10", "no2", "so2", "co", "o3", "nh3", "pb")

# Quality flags of a validated reading, in the order they are evaluated.
FLAG_UNKNOWN_POLLUTANT = "UNKNOWN_POLLUTANT"
FLAG_NA = "NA"
FLAG_UNPARSEABLE = "UNPARSEABLE"
FLAG_OUT_OF_INDEX_RANGE = "OUT_OF_INDEX_RANGE"
FLAG_MIN_GT_MAX = "MIN_GT_MAX"
FLAG_AVG_OUT_OF_RANGE = "AVG_OUT_OF_RANGE"
FLAG_BAD_COORDINATES = "BAD_COORDINATES"

# Reasons a raw-log message is refused, in the order they are checked.
REJECT_UNDECODABLE = "undecodable"
REJECT_MISSING_IDENTITY = "missing_identity"
REJECT_BAD_EVENT_TIME = "bad_event_time"
REJECT_BAD_INGESTED_AT = "bad_ingested_at"

# Reasons an hourly row gets no index.
REASON_FEW_POLLUTANTS = "fewer than 3 pollutants"
REASON_NO_PM = "neither PM2.5 nor PM10 available"

# Feed times are India Standard Time.
FEED_ZONE_OFFSET = "+05:30"
FEED_TIME_FORMAT = "d-M-yyyy H:m:s"

# Mean earth radius used by the distance calculations, in km.
EARTH_RADIUS_KM = 6371.0088

# Coverage labels by distance to the nearest station (upper bounds exclusive).
COVERAGE_BANDS = (
    (5.0, "representative"),
    (25.0, "indicative"),
)
COVERAGE_FAR = "not_covered"

# What each coverage label means to the person who asked.
COVERAGE_NOTES = {
    "representative": "within 5 km - this station reflects your local air",
    "indicative": "5-25 km away - a regional indication, not your street",
    "not_covered": "over 25 km away - no monitor covers your location",
}

# Age buckets of feed readings, in hours (upper bounds exclusive).
AGE_BUCKETS = (
    (2.0, "<2h"),
    (6.0, "2-6h"),
    (24.0, "6-24h"),
    (168.0, "1-7d"),
)
AGE_TOP_BUCKET = ">7d"


@dataclass(frozen=True)
class Thresholds:
    """Tunable thresholds of the result jobs and reports."""

    min_pollutants: int = 3
    hours_rule: int = 16
    window_hours: int = 24
    window_close_minutes: int = 30
    jump_abs: float = 150.0
    jump_max_gap_minutes: int = 120
    stuck_span_hours: int = 6
    stuck_min_readings: int = 5
    stuck_floor: float = 20.0
    live_hours: int = 3
    dark_hours: int = 6
    recent_jump_hours: int = 3
    stuck_recent_hours: int = 3
    fresh_minutes: int = 120
    default_neighbours: int = 3
    max_neighbours: int = 10
    stream_aqi_delay_hours: int = 48
    stream_delay_minutes: int = 30
    state_ttl_hours: int = 48


DEFAULTS = Thresholds()
