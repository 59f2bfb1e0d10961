"""Declarative load plans and SQL statement execution."""
