"""cashflux: behavioural cash-flow models and the data work around them, on Spark.

The package turns a bank's contractual positions (loan installments, account
balances, investment positions) into behavioural cash-flow schedules and runs the
controls, reconciliations and history tables that surround them.  Every operator
is a DataFrame transformation, so one job can cover many process dates,
entities and scenarios.

Layout:

* ``sources``    readers and writers: extracts, parameter documents, prices, history.
* ``functions``  Column expressions (date rules, parsing, formatting).
* ``operators``  reusable table operators (windows, joins, aggregates, layout).
* ``plans``      the models and controls composed from the operators.
* ``streaming``  incremental ingestion with Structured Streaming.
* ``jobs``       runnable jobs: read the tables of a data folder, run a plan, write sinks.
"""

__version__ = "0.1.0"
