"""Jobs: functions that take ``(spark, data_dir)``, apply operators to tables and return a result.

Jobs that write data also take ``out_dir``, the directory of their table store. It defaults to a
new directory under ``spark.checkpoint.dir``. The accompanying ``*_sql`` modules are DuckDB SQL
reference implementations for the jobs' default parameters; the tests compare the two.
"""
