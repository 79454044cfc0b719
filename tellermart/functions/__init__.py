"""Column expressions: business rules, exact ratios, dates and ratings."""
