"""Batch jobs that build, refresh and correct the funnel report."""
