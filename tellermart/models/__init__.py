"""Machine learning models for customer clustering, loan default scoring and fraud scoring."""
