"""Jobs that process XLSX workbooks, each a self-contained catalogue with its own rules."""
