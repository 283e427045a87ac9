"""quarry: tabular exploration and modelling jobs on the Spark DataFrame API.

The package is organised by layer:

- ``quarry.functions``: Column expressions (field splitting, lenient numbers,
  row totals, printf-style cells).
- ``quarry.operators``: DataFrame -> DataFrame building blocks (frequency
  tables, top-k, exact and approximate quantiles, profiles, keyed sampling,
  crosstabs, densities, MLlib wrappers).
- ``quarry.sources``: readers for delimited text, numbered lines, ZIP
  archives and landing folders, and the CSV / text / table sinks.
- ``quarry.plans``: the domain jobs (taxi trips, raw trip files, gradebooks,
  account files, wine archives, car ratings, fare regression), each a
  function of ``(spark, tables_dir)`` returning a DataFrame.
- ``quarry.streaming``: incremental versions of the jobs on Structured
  Streaming with checkpointed, exactly-once table updates.
"""

__version__ = "0.1.0"
