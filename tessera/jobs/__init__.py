"""Whole jobs: one function per job taking ``(spark, folder)`` of Parquet tables.

``matrix``, ``graph``, ``distances``, ``staff``, ``text``, ``streams`` and
``approx`` group the jobs by data; each module keeps the SQL statements that
state its results next to the job functions.
"""
