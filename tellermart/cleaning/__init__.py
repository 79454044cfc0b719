"""Transformations that prepare raw tables for reporting or sharing."""
