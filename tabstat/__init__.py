"""tabstat: star-schema reporting, statistics and predictive modelling on Spark.

Every public function takes and returns DataFrames (or small model objects)
so that steps chain with ``df.transform``.  Work is expressed with the
DataFrame API and MLlib; only model-sized results (coefficients, tree
nodes, cluster centres) ever reach the driver.

Sub-packages:

* ``sources``   - reading raw files and tables, writing results, catalog views
* ``functions`` - Column expressions (rounding, dates, normal law, p-values)
* ``operators`` - relational, ordering, statistics, chart, feature and model operators
* ``plans``     - the end-to-end jobs of each workload, one function per job
* ``streaming`` - incremental loads and streaming upserts
"""

__version__ = "0.1.0"
