"""Ingest the exports and the job table, and publish raw events to the topic."""
