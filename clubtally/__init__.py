"""clubtally: Spark jobs for a sports club's books and a shared-expense ledger.

The package turns exported spreadsheet tabs (members, attendance, dues,
prices, charges, payments, announcements) and landed shared-expense records
into typed tables, integrity reports, bills, account summaries, reminder
messages and monthly bookkeeping ledgers.  Every job is a DataFrame plan
built from Spark SQL built-in functions, so Catalyst prunes, pushes down and
code-generates it and the work is partitioned across the cluster.

Layout:

* ``functions`` - column expressions (parsing, dates, text rendering);
* ``sources``   - readers for sheets and expense records, writers that
  publish outputs atomically, and the JDBC transfer;
* ``operators`` - DataFrame -> DataFrame building blocks (loading, checks,
  billing, reminders, ledger, settlement, profiling, models);
* ``plans``     - whole jobs that read a folder of tables and return results;
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
