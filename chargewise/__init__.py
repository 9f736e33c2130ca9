"""Hospital price-transparency warehouse on Apache Spark.

Paged JSON sources are landed as dated runs, loaded as all-text raw tables with
lineage, staged into typed tables with exact decimal arithmetic, modelled as a
star schema, checked by declarative data-quality rules and analysed with
DataFrame queries.

Sub-packages:

- ``functions``: column expressions (strict casts, exact rounded division,
  JSON page payloads, domain helpers such as the rating tier).
- ``operators``: reusable DataFrame operators that are generic in their
  column names (newest row per key, skew-safe ranking, connected components,
  validity intervals, snapshot diffs, rule checks).
- ``sources``: landed pages and manifests, raw-table loads and backups, and
  the parallel paged fetch.
- ``plans``: the staging and mart models, analyses, quality rules, history
  views and statistical models.
- ``streaming``: Structured Streaming versions of the landing and charge jobs.
- ``jobs``: one function per named query taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
