"""Workflow analyses, with one package per domain.

In each package, `jobs.py` contains the entry points, which take a session and a source and handle I/O.
The other modules contain plain DataFrame transformations. Each `.sql` file is an independent DuckDB reference
implementation of the job with the same name; the tests compare their results.
"""
