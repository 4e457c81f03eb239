"""Column expressions for text, JSON, time and rollup wire formats."""
