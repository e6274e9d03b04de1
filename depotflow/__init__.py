"""depotflow: batch ETL, warehouse and reporting jobs for a repair shop and railway indicators.

Every job is a composition of Spark DataFrame operations. Modules:

* ``functions``  column expressions for cleaning text, codes, prices and dates
* ``sources``    readers for the input tables and raw file formats
* ``sinks``      writers that publish whole datasets
* ``operators``  reusable relational building blocks (dense ids, last-wins lookups,
                 size-checked broadcast lookups, chunked running totals, components)
* ``plans``      the jobs: staging, warehouse, reports, analytics and data checks
* ``streaming``  Structured Streaming jobs over arriving observations and workbooks
"""

__version__ = "0.1.0"
