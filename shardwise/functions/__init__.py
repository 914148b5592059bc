"""Column expressions shared by the operators: parsing, splitting, formatting."""
