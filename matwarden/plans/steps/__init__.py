"""Jobs that expose the intermediate tables of the audits."""
