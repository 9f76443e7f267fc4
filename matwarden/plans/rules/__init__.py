"""Jobs that compare the rule matrices with the catalogue."""
