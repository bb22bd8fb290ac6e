"""ledgerflow: enrich term deposits and move banking data in batch and as streams.

The library is a set of DataFrame-to-DataFrame functions and small job
definitions on top of Spark SQL and Structured Streaming:

* ``operators``  - the star join (inner, left, age-bounded), multiplicity joins,
  size-checked broadcast and line numbering of text files.
* ``functions``  - column expressions: account-key readings, CSV field encoding,
  strict number parsing, UTF-8 decoding and content ids.
* ``sources``    - endpoints (table, topic, search index, file folder), with the
  storage format as configuration and secrets taken from the environment.
* ``streaming``  - stamping, watermarks, running counts, previews, idempotent
  per-batch writers and helpers to run a query until it has caught up.
* ``plans``      - the jobs themselves: the deposit report in its batch and
  streaming forms, CSV loads and exports, message publishing and archiving,
  index mirroring and read-back.
"""

__all__ = ["operators", "functions", "sources", "streaming", "plans"]
