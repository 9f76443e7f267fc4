"""Spark audits for material master data: statuses, plants, prices and replacement rules."""

__version__ = "0.1.0"
