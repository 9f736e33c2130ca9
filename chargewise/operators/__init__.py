"""Reusable DataFrame operators, generic in their column names."""
