"""Named queries over a data directory. Each is a function of ``(spark, data_dir)``.

Queries with an exactly specified result have a DuckDB reference query alongside them, in a
``.sql`` file of the same name. The tests compare the two results.
"""
