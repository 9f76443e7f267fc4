"""Jobs that analyze replacement rules, both individually and as a graph."""
