"""Column expressions shared by the operators (time, text, labels, hashing)."""
