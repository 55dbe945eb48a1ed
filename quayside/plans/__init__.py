"""Jobs: each reads the warehouse and landed tables under a folder and returns its result.

Every job function takes ``(spark, tables_dir)`` and returns a lazy DataFrame (jobs with
side effects write them first, then return what they wrote).  Module-level ``*_SQL``
constants state the same results in plain SQL over the same tables, for checking.
"""
