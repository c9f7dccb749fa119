"""tillstack: retail point-of-sale analytics on Spark.

The package turns the raw tables a store's till database exports (receipt
headers, sold lines, payments, products, stock, staff and clock punches) into
staged tables, sales facts, daily reports, inventory health, work shifts, a
calendar dimension and data-quality reports.  Every transform is a pure
``DataFrame -> DataFrame`` function built from Spark SQL built-ins, so Catalyst
plans the whole chain and the same code runs on a laptop or a cluster.

Layout:

* ``sources``   - declared raw schemas, readers, writers, ingest and replication
* ``functions`` - column helpers shared by the operators (clocks, keys, lineage)
* ``operators`` - the transforms: staging, sales, inventory, workforce,
                  calendar, dimensions, data quality, approximate statistics
                  and forecasting
* ``plans``     - jobs that read raw tables from a location and compose the
                  operators, plus the nightly warehouse build and the merge
                  of new receipts into a stored sales fact
* ``streaming`` - Structured Streaming versions of the daily sales report and
                  the shift pairing
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
