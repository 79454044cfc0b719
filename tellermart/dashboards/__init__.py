"""Datasets for the four dashboard pages and their drill-through pages."""
