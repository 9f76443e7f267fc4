"""The status audit, the replacement audit, and the reports derived from them."""
