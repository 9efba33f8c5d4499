"""Table operations over death records and population bands."""
