"""Column functions for amounts, periods and text."""
