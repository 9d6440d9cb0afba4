"""Column expressions and shared Arrow conversion helpers for numeric tasks."""
