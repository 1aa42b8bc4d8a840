"""Ready jobs over a folder of Parquet tables.

Each job takes ``(spark, folder)`` (plus optional keyword parameters such as
``as_of`` or ``selection``) and returns a DataFrame: ``timeline``,
``conflicts``, ``requests`` (validation and admission), ``streams`` (stream
admission) and ``bookings`` (scans, cleaning, listings, messages, exports).
The ``*_sql`` modules state in DuckDB SQL what many of the jobs return.
"""
