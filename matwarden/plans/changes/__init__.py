"""Jobs on the listing change log (CDC), whose events may be late, out of order or duplicated."""
