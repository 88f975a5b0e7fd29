"""Column expressions shared by rules, loads and reports."""
