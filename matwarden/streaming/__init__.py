"""Resumable streaming jobs that process newly arrived data and persist their results."""
