"""The bank's key performance indicators, computed from cleaned tables."""
