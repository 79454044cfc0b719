"""Operational reports that take parameters, such as a period or a customer."""
