"""Models, checks, reports and load runs composed from the operators."""
