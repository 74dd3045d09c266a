"""Retail invoice logs as Spark jobs: staging, star schema, warehouse, revenue reports.

Layout:

* ``sources``   - landed tables, workbook cells and ``.xlsx`` files, saved Parquet, warehouse
* ``functions`` - column expressions: missing text, number printing, customer numbers, dates
* ``operators`` - source-order positions, dense keys, keep-first, size-checked lookups
* ``plans``     - staging, star, reports, audits, estimates, the full rebuild
* ``streaming`` - the landing stream, incremental staging and star, live reports
* ``jobs``      - each job as a function of (spark, folder of landed tables)
"""
