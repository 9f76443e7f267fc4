"""Jobs that use material descriptions for similarity matching and missing value imputation."""
