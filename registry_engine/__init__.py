"""A Spark engine for a national company registry.

It loads the registry's zipped, headerless CSV snapshots into Parquet tables
and answers the questions a registry dashboard, company search and sales-lead
tool ask of them -- all as Spark jobs that scale with the data.

Modules:

* ``schemas`` -- the ten layouts, routing rules and code domains.
* ``functions`` -- column expressions (IDs, dates, capital, names, labels).
* ``operators`` -- filters, joins, lookups, quality checks, graph components.
* ``sources`` -- archive unpacking, CSV record parsing, index-page links, exports.
* ``plans`` -- end-to-end jobs over DataFrames.
* ``streaming`` -- incremental ingest, counts and lead feeds.
* ``jobs`` -- every job as a function of ``(spark, data_dir)``.
* ``sql_statements`` -- the SQL statement of what each stateable job returns.

``python -m registry_engine --list`` lists the jobs; ``python -m
registry_engine JOB DATA_DIR`` runs one.
"""

__version__ = "0.1.0"
