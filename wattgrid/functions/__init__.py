"""Column functions: text, numbers, times and contract values."""
