"""Whole jobs and reports over a folder of tables.

Each public function takes `(spark, base_dir, **parameters)`, where `base_dir`
holds one `<table>.parquet` per table, and returns a DataFrame. Jobs that write
tables put them in a fresh run folder under the session's shared checkpoint
folder and return what they wrote, read back.
"""
