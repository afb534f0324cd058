"""Funnel analytics for the click logs of a job board, on Apache Spark."""

from adfunnel.session import build_session, configure

__all__ = ["build_session", "configure"]
