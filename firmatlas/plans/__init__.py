"""The batch jobs. Each takes a session and the folder of the tables, and returns a DataFrame.

A module named ``<topic>_sql`` states the jobs of ``<topic>`` once more as plain DuckDB SQL.
The jobs never run that SQL; the tests compare the two.
"""
