"""Column expressions, and the NumPy geometry that runs inside tasks."""
