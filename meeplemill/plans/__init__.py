"""Jobs composed from the operators. Each job is a function that takes ``(spark, data_dir)``.

``data_dir`` contains the input tables defined in ``meeplemill.sources.tables``. Jobs that write
output also take ``output_dir``, which defaults to a new folder under the shared folder.
``sql/`` contains DuckDB reference queries that the tests use to verify exact results.
"""
