"""wagerlens: Spark jobs that replay, settle, audit and report on wagering data.

The package works on recorded tables (rounds, ledger, players, seeds) and raw
logs (bet requests, bonus claims, seed events, logins, bot messages).  Every
job is a function from DataFrames to a DataFrame, built from Spark SQL
expressions so Catalyst can prune, push down and code-generate the plan.

Layout:

* ``sources``   - reading and writing the tables (canonical schemas, round store).
* ``functions`` - column expressions shared by jobs: draw hashes, game rules,
                  HMAC, JSON documents, skew-safe ordered scans, interval lookups.
* ``operators`` - the jobs themselves, grouped by subject.
* ``plans``     - end-to-end jobs that read a folder of tables and run operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
