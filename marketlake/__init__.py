"""marketlake: market-data ingestion and multi-manager portfolio analytics on Apache Spark.

The package turns landed daily price bars (CSV lines or provider JSON) into a clean, validated,
deduplicated price store, and computes holdings, income, allocation, valuation, drawdown and
manager-performance reports on top of it. Every operator is a ``DataFrame -> DataFrame`` function
built from Spark's own expressions, so Catalyst plans, prunes and pushes down the whole chain.

Layout:

* ``functions``  column expressions shared by the operators (parsing, null handling, safe maths)
* ``sources``    readers for landed files, stored tables and provider payloads
* ``operators``  the transformations (cleaning, validation, returns, store merges, analytics, audits)
* ``plans``      end-to-end jobs that take a tables folder and return a DataFrame
* ``streaming``  incremental ingestion and continuously maintained outlier alerts
"""

__version__ = "0.1.0"
