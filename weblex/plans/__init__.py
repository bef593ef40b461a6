"""Whole jobs over a folder of input tables.

Every job takes ``(spark, tables_dir)`` plus keyword options, reads only
the columns it needs, and returns a DataFrame.  Jobs that write reports,
archives or collections write to ``out_dir`` (by default a fresh folder
under ``spark.checkpoint.dir``) and return what they wrote, read back.
"""
