"""Predefined queries over a folder of releases, each a function of ``(spark, data_dir)``.

Queries expect the tables named in :mod:`darkhours.queries.inputs`. Those that write data use a new
path in the session's shared folder and log it. Queries that can be expressed in SQL have a
``.sql`` file of the same name alongside them; see :mod:`darkhours.queries.statements`.
"""
