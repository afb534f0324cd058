"""Visitor behaviour analytics: sessions, journeys, attribution and invalid clicks."""
