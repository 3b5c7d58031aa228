"""The batch jobs on flight data.

Functions marked ``@job`` take a session and a folder of input tables. Those that write something also take an
``output`` folder and otherwise use a new one. A module ``x_sql`` states the results of ``x`` again in DuckDB
SQL; the tests hold the two against each other.
"""
