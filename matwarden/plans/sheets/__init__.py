"""Jobs that process an archive of decoded sheets, where each file has its own headers."""
