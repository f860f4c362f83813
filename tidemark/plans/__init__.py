"""The named jobs.

Each job is a function of ``(spark, data_dir)`` that reads the raw tables
under ``data_dir`` (and, for rolls and sinks, the state it wrote under the
shared work folder) and returns its result as a DataFrame.
"""
