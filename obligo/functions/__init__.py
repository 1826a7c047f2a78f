"""Column expressions: text normalisation, date arithmetic and feature rules."""
