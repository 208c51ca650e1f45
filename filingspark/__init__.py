"""Spark-native engine for quarterly institutional-holdings filings.

The package turns raw filing tables (tab-delimited tables shipped in archives and
listed on web pages) into a typed, keyed warehouse and answers holdings questions
over it. Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; only the modules in ``sources`` and the load operators
touch storage.

Layout:

* ``schemas``    - the single schema registry (warehouse names, types, keys, aliases)
* ``functions``  - column expressions: text strip, date and integer parsing, archive
                   windows, HTML and JSON helpers
* ``sources``    - readers and writers: raw tables, archives, members, staging files,
                   JSON manifests, JDBC
* ``operators``  - normalization, warehouse form, loading, holdings analytics,
                   data-quality audits, link discovery and text enrichment
* ``streaming``  - Structured Streaming jobs
* ``plans``      - end-to-end jobs of the form ``job(spark, data_dir)``
"""

__version__ = "0.1.0"
