"""Point-in-time analytics on fund NAV histories, written as Spark DataFrame jobs.

The package reads a fund data vendor's tables (Parquet or JDBC), derives
dividend-adjusted trailing returns and NAV quality reports, and publishes
results to key-value hashes, text folders or Parquet tables.

Layout:

* ``functions``  column builders (calendar arithmetic, guarded ratios, text rendering)
* ``operators``  reusable DataFrame operators (as-of join, latest-per-key, sketches, graphs)
* ``plans``      the fund jobs built from those operators
* ``sources``    JDBC scans, hash and file sinks, incremental landing tables
* ``streaming``  Structured Streaming versions of the jobs that must stay current
"""

import sys

from pyspark import cloudpickle

# Task closures and Python UDFs of this package are pickled by value, so
# executors run them without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from fundlens.tables import FundTables, read_fund_tables

__all__ = ["FundTables", "read_fund_tables"]
