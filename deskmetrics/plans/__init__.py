"""Batch jobs, with one package per subject area.

A ``.sql`` file next to a job holds its DuckDB reference query; the tests compare their results.
"""
