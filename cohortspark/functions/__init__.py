"""Column expressions (parsing, hashing, formatting) and the code sets the rules use."""
