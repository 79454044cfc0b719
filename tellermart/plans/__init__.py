"""Multi-stage pipelines, from loading extracts to the nightly refresh."""
