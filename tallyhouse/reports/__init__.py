"""Reports, organized by subject area.

Each module contains pure DataFrame transformations, followed by the jobs that run them against
the warehouse. The ``.sql`` file named after a job is a DuckDB reference query that produces the
same result for the default run day; the tests compare the two.
"""
