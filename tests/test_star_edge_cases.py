"""A hand-made delivery run through real CSV and text files, from raw feeds to reports.

The rows are made up for the test.  Each accident pins down one rule:
duplicate IDs, latest-not-nearest matching, the hour band at midnight,
NULLs that defeat lookups, zip codes without geography, tied observations
and negative durations.
"""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F
from starloom.plans import reports
from starloom.plans.weather import parse_weather_log, split_weather_lines
from starloom.sources.feeds import FEEDS, LIGHT_COLUMNS, POI_FLAGS, read_accident_feeds, read_csv_text

# ID, feed, start, end, zip, street, airport, true flags ("Stop=NULL" leaves Stop empty), light.
ACCIDENTS = [
    ("A-1", "Mountain", "2019-03-05 10:30:00", "2019-03-05 11:00:30", "80202", "Main St", "KAAA", "Amenity", "DDDD"),
    ("A-1", "Pacific", "2019-03-05 10:30:00", "2019-03-05 11:00:30", "80202", "Main St", "KAAA", "Amenity", "DDDD"),
    ("A-2", "Mountain", "2019-03-05 23:50:00", "2019-03-06 00:20:00", "80202", "Main St", "KAAA", "Railway", "NNNN"),
    ("A-3", "Eastern", "2019-07-01 05:59:59", "2019-07-01 06:00:28", "02134", "Elm St", "KBBB", "", "NDDD"),
    ("A-4", "Central", "2020-03-09 06:00:00", "2020-03-09 07:00:00", "99999", "Oak St", "KCCC", "", "NDDD"),
    ("A-5", "Eastern", "2019-07-01 12:00:00", "2019-07-01 12:10:00", "02134", "Elm St", "KBBB", "", "DDD-"),
    ("A-6", "Eastern", "2020-03-09 18:00:00", "2020-03-09 17:58:30", "02134", "Elm St", "KBBB", "Crossing Stop", "DDDD"),
    ("A-7", "Eastern", "2020-03-09 18:30:00", "2020-03-09 19:00:00", "02134", "Elm St", "KBBB", "Stop=NULL", "DDDD"),
]

GEO = [
    ("Mountain", "80202", "Denver", "Denver", "CO", "US", "US/Mountain"),
    ("Eastern", "02134", "Boston", "Suffolk", "MA", "US", "US/Eastern"),
]

# Station, time, temperature, humidity, visibility, condition.
OBSERVATIONS = [
    ("KAAA", "2019-03-05 10:25:00.0", "40.0", "50.0", "10.0", "Clear"),
    ("KAAA", "2019-03-05 15:59:00.0", "36.9", "55.0", "9.0", "Overcast"),
    ("KAAA", "2019-03-05 16:00:00.0", "46.0", "55.0", "9.0", "Rain"),
    ("KAAA", "2019-03-06 00:05:00.0", "40.0", "50.0", "10.0", "Clear"),
    ("KBBB", "2019-07-01 06:00:00.0", "70.0", "N/A", "10.0", "Fair"),
    ("KBBB", "2020-03-09 18:10:00.0", "30.0", "80.0", "2.0", "Snow"),
    ("KBBB", "2020-03-09 18:10:00.0", "31.0", "80.0", "2.0", "Snow"),
]


def _sentence(code, observed, t, h, v, cond):
    date, time = observed.split(" ")
    return (
        f"On {date} {time} at the weather station at the airport {code} the following weather conditions "
        f"were noted: Temperature (F): {t}, Wind Chill (F): 0.0, Humidity (%): {h}, Pressure (in): 0.0, "
        f"Visibility (miles): {v}, Wind Direction: 0.0, Wind Speed (mph): 0.0, Precipitation (in): 0.0, "
        f"Weather Condition: {cond}"
    )


def _write_accidents(folder: str) -> dict[str, str]:
    header = ["ID", "Start_Time", "End_Time", "Zipcode", "Street", "Airport_Code", *LIGHT_COLUMNS, *POI_FLAGS]
    paths = {}
    for n, feed in enumerate(FEEDS):
        # Every other feed lists its columns in reverse order: columns are taken by name.
        cols = header if n % 2 == 0 else header[::-1]
        path = os.path.join(folder, f"main{feed}.csv")
        with open(path, "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(cols)
            for acc_id, f, start, end, zipc, street, airport, flags, light in ACCIDENTS:
                if f != feed:
                    continue
                row = {"ID": acc_id, "Start_Time": start, "End_Time": end, "Zipcode": zipc, "Street": street,
                       "Airport_Code": airport}
                for col, mark in zip(LIGHT_COLUMNS, light):
                    row[col] = {"D": "Day", "N": "Night", "-": ""}[mark]
                for flag in POI_FLAGS:
                    row[flag] = "True" if flag in flags.split() else "False"
                if "Stop=NULL" in flags:
                    row["Stop"] = ""
                w.writerow([row[c] for c in cols])
        paths[feed] = path
    return paths


def _write_geo(folder: str) -> dict[str, str]:
    paths = {}
    for feed in FEEDS:
        path = os.path.join(folder, f"geo{feed}.csv")
        with open(path, "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(["Zipcode", "City", "County", "State", "Country", "Timezone"])
            for row in GEO:
                if row[0] == feed:
                    w.writerow(row[1:])
        paths[feed] = path
    return paths


def _write_weather(folder: str) -> str:
    path = os.path.join(folder, "weather.txt")
    with open(path, "w") as fh:
        for obs in OBSERVATIONS:
            fh.write(_sentence(*obs) + "\n")
        fh.write("-- junk line made up for the test --\n")
        fh.write("\n")
    return path


def test_a_large_csv_file_without_line_breaks_is_shared_by_tasks(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text("a,b\n" + "".join(f'{i},"x, {i}"\n' for i in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        whole, shared = (read_csv_text(spark, str(path), line_breaks=b) for b in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < shared.rdd.getNumPartitions()
        assert sorted(whole.collect()) == sorted(shared.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
