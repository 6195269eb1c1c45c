"""Named jobs: each takes ``(spark, data_dir)``, reads the raw tables in
``data_dir`` and returns its result as a DataFrame."""
