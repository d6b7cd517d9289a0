"""trialwise: Spark analytics for clinical-trial registry snapshots.

The library reads yearly registry snapshots (``trials``), a medical term
hierarchy (``mesh``) and a table of penalties against drug companies
(``pharma``), plus the raw delivery formats of the newest snapshot
(``trial_lines``) and of penalty amendments (``penalty_lines``).  Every
analysis is a lazy DataFrame built from built-in Spark expressions, so
Catalyst prunes columns, pushes filters into the scan and plans partial
aggregation; the caller decides which action to run.

Layout:

* ``sources``    reading tables, delimited files, raw lines and the catalog
* ``functions``  column expressions (literal splits, strict month parsing,
                 money parsing, name keys)
* ``operators``  table-agnostic steps (explode lists, top-k, anti joins,
                 record selection, hierarchy roll-ups, graph iterations)
* ``plans``      the registry analyses composed from the operators
* ``streaming``  Structured Streaming jobs over arriving records and lines
* ``models``     Spark ML jobs (stop-risk model, root classifier, forecast)
* ``jobs``       one function per analysis taking ``(spark, tables_root)``
"""

__version__ = "0.1.0"
