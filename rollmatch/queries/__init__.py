"""Preconfigured entry points that run each job and report on a directory of input tables.

Each query takes `(spark, data_dir)`, where `data_dir` contains `<table>.parquet` for the tables in
`schemas.TABLE_SCHEMAS`. The directory is never modified. Job output goes to a scratch directory
that exists for the lifetime of the application; call the job in `plans` to set the output path.

The `*_sql` modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""
