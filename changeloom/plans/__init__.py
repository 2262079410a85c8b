"""Built-in jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables defined in :mod:`changeloom.sources.tables`. Jobs that write data
also take an ``output`` directory, which defaults to a new subdirectory of the shared directory.
"""
