"""starforge: a PySpark job library that turns landed flight-position snapshots
into an analytics-ready star schema.

Position reports of a regional-jet fleet are polled every 30 minutes and land as
files. starforge cleans and deduplicates them, enriches them from flight details
and from airline and airport lookups, builds one fact table and four dimensions
with gap-free per-snapshot surrogate keys, checks the declared key and
referential constraints, and publishes every snapshot as CSV, in batch or with
Structured Streaming. Everything runs as DataFrame plans so that Catalyst
chooses the physical strategy and the jobs scale with the number of snapshots.

Layout:

- ``sources``: declared-schema readers for the landed tables, CSV writer/reader
  and the snapshot publisher.
- ``functions``: column expressions (missing-marker handling, UTC calendar
  parts, snapshot labels, great-circle distance).
- ``operators``: general DataFrame operators that know nothing about flights
  (ordered dedup, gap-free numbering, lookups, graph iterations, keyed merges,
  constraint checks).
- ``plans``: the flight layer that composes operators into the star schema,
  reports and history tables.
- ``streaming``: Structured Streaming forms of the snapshot run and of the live
  report tables.
- ``jobs``: one entry point per job, taking a SparkSession and the folder that
  holds the landed tables.
"""

__version__ = "0.1.0"
