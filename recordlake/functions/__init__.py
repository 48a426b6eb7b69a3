"""Column expressions shared by the operators: text, keys, casts, JSON, names."""
