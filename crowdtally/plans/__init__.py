"""The jobs: each ``run_*(spark, data_dir, ...)`` reads landed tables from ``data_dir`` and returns
its result as a DataFrame (optionally writing it); each ``*_of(df, ...)`` is the plan itself."""
