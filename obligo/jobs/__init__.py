"""Job entry points.

Every function here takes ``(spark, root)``, where ``root`` is the folder
holding the source tables as ``<name>.parquet``, and returns a DataFrame.
Jobs that write (reports, cleaned tables, prediction files) write under
``obligo.session.output_root(spark)`` unless given an explicit folder, and
return the written data read back.
"""
