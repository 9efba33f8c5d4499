"""obitus: mortality and population analytics on Apache Spark.

The library turns fixed-width civil death registers and age-banded population
workbooks into typed Spark tables, and derives from them life expectancy per
department and year, mean ages at death, rankings, data-quality reports and
map-ready regional tables.

Every function takes and returns Spark ``DataFrame`` or ``Column`` objects and
is built from Spark's own expressions, so Catalyst plans, prunes and pushes
down the whole computation.  Nothing is collected to the driver.

Subpackages:

* ``obitus.functions``  - column expressions (dates, ages, places, age bands)
* ``obitus.sources``    - readers and writers (register lines, workbook cells,
  file catalogue, map outlines, Parquet and JSON Lines sinks)
* ``obitus.operators``  - table operations (life table, reports, rankings,
  duplicates, approximate statistics, population checks, map tables)
* ``obitus.plans``      - complete batch jobs over a folder of tables,
  including idempotent incremental loads
* ``obitus.streaming``  - Structured Streaming versions of the loads and counts
"""

__version__ = "0.1.0"
