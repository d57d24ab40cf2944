"""Runnable batch jobs, which wire sources, operators and models together.

Every job takes ``(spark, source)``, where ``source`` is the folder of raw feed tables, and returns a DataFrame. Reports
and models also accept the folder of a refreshed namespace, and then read its materialized silver and gold tables. Jobs
that write tables take a ``namespace``, which defaults to a new scratch namespace.
"""
