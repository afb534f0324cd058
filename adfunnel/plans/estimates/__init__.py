"""Audience and price estimates from sketches of bounded size."""
