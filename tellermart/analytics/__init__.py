"""Exploratory analyses of customers, credit risk, fraud, branches and deposits."""
