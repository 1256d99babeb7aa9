"""Named jobs.  Each takes ``(spark, tables_dir)``, reads the project's
tables from ``tables_dir`` and returns a DataFrame (jobs that write also
return what they wrote, read back)."""
