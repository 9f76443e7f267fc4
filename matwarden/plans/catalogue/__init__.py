"""Data quality jobs for the catalogue itself, before any business rule is applied."""
