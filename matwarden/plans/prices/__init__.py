"""Jobs on the price list: record selection, validity periods and outlier detection."""
