"""Batch jobs, one package per domain. Each `queries` module runs them on a directory of tables."""
