"""lineforge: PySpark batch and streaming jobs that turn raw delimited files, text and
database tables into clean, uniformly typed tables.

Subpackages:

* ``functions`` - column expressions (quote-aware field splitting, strict typing, tokens).
* ``operators`` - DataFrame-to-DataFrame building blocks (schema binding, size-checked joins,
  sketches).
* ``sources``   - readers and writers (CSV, text, JDBC, file inventories, commit-logged tables).
* ``plans``     - the jobs themselves, one module per business area.
* ``streaming`` - Structured Streaming versions of the billing load and the word count.
* ``jobs``      - entry points taking ``(spark, tables_dir)`` that load the named Parquet tables
  and run one job each.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
