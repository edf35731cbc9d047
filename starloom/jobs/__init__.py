"""Runnable jobs: each takes a Spark session and the folder holding the tables.

The folder holds one Parquet table per name: the raw deliveries
``accident_rows``, ``geo_rows`` and ``weather_lines``, and a star schema
loaded earlier (``accidents_fact``, ``day_dim``, ``time_dim``, ``poi_dim``,
``weather_dim``, ``location_dim``).  Jobs that load tables write them to the
``star`` database of the session catalog and return what they wrote.
"""
