"""The named jobs.  Each takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; nothing is collected to the driver.  Where plain
SQL states the same result, it sits beside the job as a ``*_SQL`` constant (DuckDB
dialect, over views named like the tables) and the tests compare the two."""
