"""starloom: road-accident star-schema loading and reporting on Spark.

Subpackages:

- ``sources``: readers for the raw feeds and folders of tables, and the ORC
  catalog tables of the star schema.
- ``functions``: column expressions (strict timestamp parsing, slots,
  durations, flag counts).
- ``operators``: general DataFrame operators - repeatable deduplication,
  dense surrogate keys, the hour-band as-of matcher, size-checked lookups,
  merges and quarantine splits.
- ``plans``: the accident domain built from those operators - features,
  weather parsing, dimensions, the fact load and reports.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``jobs``: entry points taking a session and a folder of tables.
"""

__version__ = "0.5.0"
