"""Readers for the raw deliveries: regional accident and geography CSV feeds and
the weather text log.

CSV files are read as text and columns are taken by their header names, then
converted to declared types.  Schema inference would need an extra pass per
file, drop the leading zeros of zip codes, and bind columns by position, so a
feed whose columns arrive in another order would be silently mixed up.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import parse_timestamp

# The four regional feeds, in delivery order.
FEEDS = ("Mountain", "Pacific", "Central", "Eastern")

LIGHT_COLUMNS = ("Sunrise_Sunset", "Civil_Twilight", "Nautical_Twilight", "Astronomical_Twilight")

# Points-of-interest flags of an accident, in feed order.
POI_FLAGS = (
    "Amenity", "Bump", "Crossing", "Give_Way", "Junction", "No_Exit", "Railway",
    "Roundabout", "Station", "Stop", "Traffic_Calming", "Traffic_Signal", "Turning_Loop",
)

# Declared types of the accident feed columns, in table order.
ACCIDENT_TYPES: dict[str, str] = {
    "feed": "string",
    "ID": "string",
    "Severity": "int",
    "Start_Time": "timestamp_ntz",
    "End_Time": "timestamp_ntz",
    "Description": "string",
    "Street": "string",
    "Zipcode": "string",
    "Airport_Code": "string",
    **{c: "string" for c in LIGHT_COLUMNS},
    **{c: "boolean" for c in POI_FLAGS},
}

GEO_COLUMNS = ("feed", "Zipcode", "City", "County", "State", "Country", "Timezone")


# Without these an accident cannot be told from others, placed or matched.
REQUIRED_ACCIDENT_COLUMNS = ("ID", "Start_Time", "End_Time", "Street", "Zipcode", "Airport_Code")


def conform(df: DataFrame, types: Mapping[str, str], required: Sequence[str] = ()) -> DataFrame:
    """Select ``types`` by name, in that order, converting text leniently.

    Timestamps must read as ``yyyy-MM-dd HH:mm:ss[.fraction]``; numbers and
    booleans that do not parse become NULL rather than failing the job.
    Columns already of the declared type pass through unchanged.  Headers match
    in any case.  A declared column the delivery does not carry (older files
    lack some) reads as NULL, but a missing ``required`` one is an error.
    """
    have = {name.lower(): kind for name, kind in df.dtypes}
    missing = [name for name in required if name.lower() not in have]
    if missing:
        raise ValueError(f"the delivery lacks the columns {', '.join(missing)}; it has {', '.join(df.columns)}")
    cols = []
    for name, kind in types.items():
        c = F.col(name)
        if name.lower() not in have:
            cols.append(F.lit(None).cast(kind).alias(name))
        elif have[name.lower()] == kind:
            cols.append(c.alias(name))
        elif kind == "timestamp_ntz":
            cols.append(parse_timestamp(c).alias(name))
        else:
            cols.append(c.try_cast(kind).alias(name))
    return df.select(*cols)


def read_csv_text(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """CSV with a header, every column kept as text under its header name.

    Nothing between two commas is NULL and ``""`` is empty text.  Quoted values may
    hold commas, doubled quotes and line breaks.  Because of
    the line breaks each file is read by one task.  Without ``line_breaks``, many
    tasks share a large file, but a value with a line break would tear its row.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    # Spark reads every text equal to nullValue as NULL, so that must be one that no value has.
    return reader.option("nullValue", "\ue000").option("escape", '"').option("multiLine", line_breaks).csv(path)


def write_feed_files(rows: DataFrame, folder: str) -> dict[str, str]:
    """Write rows as CSV, one folder per feed, so that ``read_feed_files`` gets the same values back.

    Returns the folders by feed.  NULL is written as nothing and empty text as ``""``.
    """
    paths = {feed: f"{folder}/{feed}" for feed in FEEDS}
    for feed, path in paths.items():
        writer = rows.where(F.col("feed") == feed).drop("feed").write.option("header", True).option("escape", '"')
        writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return paths


def read_feed_files(
    spark: SparkSession, paths: Mapping[str, str], types: Mapping[str, str], required: Sequence[str] = (), line_breaks: bool = True
) -> DataFrame:
    """Read one CSV file per feed, tag its rows with ``feed``, and stack them by name.

    Each file is read on its own because one multi-file read applies the
    first file's header to all of them.
    """
    parts = []
    for feed, path in paths.items():
        raw = read_csv_text(spark, path, line_breaks).withColumn("feed", F.lit(feed))
        parts.append(conform(raw, types, required))
    return reduce(DataFrame.unionByName, parts)


def read_accident_feeds(spark: SparkSession, paths: Mapping[str, str], line_breaks: bool = True) -> DataFrame:
    """Accident rows of every feed with declared types; no row is dropped."""
    return read_feed_files(spark, paths, ACCIDENT_TYPES, REQUIRED_ACCIDENT_COLUMNS, line_breaks)


def read_geo_feeds(spark: SparkSession, paths: Mapping[str, str], line_breaks: bool = True) -> DataFrame:
    """Geography rows of every feed, all text (zip codes keep leading zeros)."""
    return read_feed_files(spark, paths, {c: "string" for c in GEO_COLUMNS}, ("Zipcode",), line_breaks)


def read_weather_log(spark: SparkSession, path: str) -> DataFrame:
    """The weather log as one row per line, in a column named ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")
