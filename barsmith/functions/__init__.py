"""Column expressions shared by the operators: windows, scalars, recurrences, formatting."""
