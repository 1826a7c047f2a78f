"""Loan-specific compositions of the operators: cleaning, assembly, modelling."""
