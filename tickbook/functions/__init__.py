"""Column expressions shared by the operators: numbers, subjects, text."""
