"""Data sources and sinks: tables, workbooks, scratch storage and output stores."""
