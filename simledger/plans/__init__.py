"""Pipelines composed from sources, functions and operators."""
