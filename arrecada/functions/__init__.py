"""Column expressions shared by the warehouse builders and the reports."""
