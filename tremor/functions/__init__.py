"""Column functions shared by the operators: JSON kinds, lenient parsing, windows, geometry, text."""
