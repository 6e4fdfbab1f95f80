"""Predefined queries and jobs over a folder of game-log tables.

Each takes ``(spark, folder)`` and returns a DataFrame formatted for display, with hash keys as
lowercase hex and timestamps in UTC. Dates and other parameters are keyword arguments with defaults.
Jobs never write to ``folder``; they work on copies in a scratch warehouse.

``sql/<name>.sql`` holds the DuckDB query defining the expected result of the function of that name.
"""
