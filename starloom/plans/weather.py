"""The weather log: one English sentence per observation, turned into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import parse_timestamp, to_float
from starloom.operators.records import extract_template, split_template, template_regex

# The sentence of one observation: this prefix, then twelve non-empty slots
# separated by these texts; the last slot (the condition) runs to the end.
WEATHER_PREFIX = "On "
WEATHER_SEPARATORS = (
    " ",
    " at the weather station at the airport ",
    " the following weather conditions were noted: Temperature (F): ",
    ", Wind Chill (F): ",
    ", Humidity (%): ",
    ", Pressure (in): ",
    ", Visibility (miles): ",
    ", Wind Direction: ",
    ", Wind Speed (mph): ",
    ", Precipitation (in): ",
    ", Weather Condition: ",
)
# The same sentence as a regular expression with greedy (.+) slots.
WEATHER_SENTENCE = template_regex(WEATHER_PREFIX, WEATHER_SEPARATORS)

# Names of the twelve slots, in sentence order.
WEATHER_FIELDS = (
    "obs_date", "obs_time", "airport", "temperature", "wind_chill", "humidity", "pressure",
    "visibility", "wind_direction", "wind_speed", "precipitation", "condition",
)

OBSERVATION_COLUMNS = ("Airport_Code", "observed", "Temperature", "Humidity", "Visibility", "Weather_condition")
READING_COLUMNS = ("Temperature", "Humidity", "Visibility", "Weather_condition")


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread the log over all cores when it arrives in fewer partitions than cores.

    Splitting sentences costs far more CPU than reading them, so a log stored
    as a few large row groups is worth one round-robin shuffle; a log already
    read in many partitions is left alone.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def extract_weather_fields(lines: DataFrame) -> DataFrame:
    """The twelve slot texts of every well-formed line; other lines are dropped."""
    return extract_template(spread_lines(lines), WEATHER_PREFIX, WEATHER_SEPARATORS, WEATHER_FIELDS)


def _typed(fields: DataFrame) -> DataFrame:
    return fields.select(
        F.col("airport").alias("Airport_Code"),
        parse_timestamp(F.concat_ws(" ", "obs_date", "obs_time")).alias("observed"),
        to_float("temperature").alias("Temperature"),
        to_float("humidity").alias("Humidity"),
        to_float("visibility").alias("Visibility"),
        F.col("condition").alias("Weather_condition"),
    )


def parse_weather_log(lines: DataFrame) -> DataFrame:
    """Typed observations: station, time and readings; repeated lines stay repeated.

    Readings that are not numbers (such as ``N/A``) become NULL, as does a
    time that does not read as ``yyyy-MM-dd HH:mm:ss[.fraction]``.
    """
    return _typed(extract_weather_fields(lines))


def split_weather_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(observations, rejected)``: parsed rows and the unusable lines with a reason.

    ``no_match`` marks lines that are not the sentence; ``bad_time`` marks
    sentences whose date and time do not read as a timestamp.  These also stay
    among the observations, with a NULL time, so that those are exactly the
    rows of ``parse_weather_log``.  The sentence is split once per line.
    """
    split = split_template(spread_lines(lines.select("line")), "line", WEATHER_PREFIX, WEATHER_SEPARATORS, "_slots")
    slots = F.col("_slots")
    observed = parse_timestamp(F.concat_ws(" ", slots[0], slots[1]))
    reason = F.when(slots.isNull(), F.lit("no_match")).when(observed.isNull(), F.lit("bad_time"))
    tagged = split.withColumn("reason", reason)
    accepted = tagged.where(slots.isNotNull()).select(
        *[slots[i].alias(name) for i, name in enumerate(WEATHER_FIELDS)]
    )
    rejected = tagged.where(F.col("reason").isNotNull()).select("line", "reason")
    return _typed(accepted), rejected


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts occurring more than once, compared exactly, with their copies."""
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def observations_per_airport_day(observations: DataFrame) -> DataFrame:
    """Observations and distinct observation times per station and date."""
    return (
        observations.where(F.col("observed").isNotNull())
        .groupBy("Airport_Code", F.to_date("observed").alias("obs_date"))
        .agg(F.count(F.lit(1)).alias("observations"), F.countDistinct("observed").alias("distinct_times"))
    )


def weather_by_airport_month(observations: DataFrame) -> DataFrame:
    """Observation count and mean temperature and humidity per station and month."""
    t = F.col("observed")
    return (
        observations.where(t.isNotNull())
        .groupBy("Airport_Code", F.year(t).alias("Year"), F.month(t).alias("Month"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.avg(F.col("Temperature").cast("double")).alias("avg_temperature"),
            F.avg(F.col("Humidity").cast("double")).alias("avg_humidity"),
        )
    )
