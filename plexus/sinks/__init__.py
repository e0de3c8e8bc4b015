"""Writers for job results: delimited text reports and quarantine tables."""
