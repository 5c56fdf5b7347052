"""Column expressions shared by the operators: hashing, calendar parts, text parsing."""
