"""Structured Streaming jobs: invoice lines parsed as they land, device state kept current."""
