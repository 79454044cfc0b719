"""Jobs that incrementally update stored tables from the daily feeds."""
