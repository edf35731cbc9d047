"""Zip-code geography of the feeds: enrichment and its gaps and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import ordered_dense_keys
from starloom.plans.dimensions import GEO_ATTRIBUTES, enrich_geography, located_streets


def left_enrich_geography(rows: DataFrame, geo: DataFrame) -> DataFrame:
    """Every accident row with each geography row of its feed and zip, or NULLs when none."""
    enriched = enrich_geography(rows.select("feed", "ID", "Zipcode", "Street"), geo)
    return enriched.select("feed", "ID", "Zipcode", "Street", *GEO_ATTRIBUTES)


def accidents_without_geography(rows: DataFrame, geo: DataFrame) -> DataFrame:
    """(feed, zip) pairs used by accidents that the feed's geography lacks.

    Accident rows are counted per pair first, so the anti-join and the
    lookup of other feeds see one row per pair.
    """
    used = rows.where(F.col("Zipcode").isNotNull()).groupBy("feed", "Zipcode").agg(
        F.count(F.lit(1)).alias("accident_rows")
    )
    known = geo.where(F.col("Zipcode").isNotNull()).select("feed", "Zipcode").distinct()
    missing = used.join(known, ["feed", "Zipcode"], "left_anti")
    feeds_per_zip = known.groupBy("Zipcode").agg(F.count(F.lit(1)).alias("_feeds"))
    # The pair's own feed lacks the zip, so every feed holding it is another feed.
    return missing.join(feeds_per_zip, "Zipcode", "left").select(
        "feed", "Zipcode", "accident_rows", F.coalesce("_feeds", F.lit(0)).cast("long").alias("other_feeds")
    )


def geo_zip_conflicts(geo: DataFrame) -> DataFrame:
    """Zips with more than one geography version or delivered by more than one feed."""
    version = F.struct(*GEO_ATTRIBUTES)
    return (
        geo.where(F.col("Zipcode").isNotNull())
        .groupBy("Zipcode")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("feed").alias("feeds"),
            F.countDistinct(version).alias("versions"),
        )
        .where((F.col("versions") > 1) | (F.col("feeds") > 1))
    )


def zip_street_keys(rows: DataFrame) -> DataFrame:
    """Distinct (zip, street) pairs numbered 1..N in ascending order, NULL first."""
    pairs = rows.select("Zipcode", "Street").distinct()
    keyed = ordered_dense_keys(pairs, "pair_id", ["Zipcode", "Street"])
    return keyed.select("Zipcode", "Street", "pair_id")


def location_spelling_variants(rows: DataFrame, geo: DataFrame) -> DataFrame:
    """Location members a load would build that differ only in the case or surrounding
    spaces of their street or city.

    Such members split one place over several keys, so its accidents are
    spread over them in every report.  One row per normalized place with
    more than one spelling, told apart by the accidents' zip, which places without
    geography have too: ``members`` (distinct members) and ``spellings``
    (distinct exact street and city pairs).
    """
    members = located_streets(rows, geo)
    return (
        members.groupBy(
            "Zipcode", F.upper(F.trim(F.col("Street"))).alias("street_key"),
            F.upper(F.trim(F.col("City"))).alias("city_key"), "County", "State", "Country", "Timezone",
        )
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.countDistinct(F.struct("Street", "City")).alias("spellings"),
        )
        .where(F.col("spellings") > 1)
    )


LOCATION_SPELLING_VARIANTS_SQL = """
WITH m AS (
  SELECT DISTINCT a.Zipcode, a.Street, g.Zipcode AS Zip_code, g.City, g.County, g.State, g.Country, g.Timezone
  FROM accident_rows a LEFT JOIN geo_rows g ON a.feed = g.feed AND a.Zipcode = g.Zipcode
)
SELECT Zipcode, upper(trim(Street)) AS street_key, upper(trim(City)) AS city_key, County, State, Country, Timezone,
       CAST(count(*) AS BIGINT) AS members, CAST(count(DISTINCT (Street, City)) AS BIGINT) AS spellings
FROM m
GROUP BY ALL
HAVING count(DISTINCT (Street, City)) > 1
"""
