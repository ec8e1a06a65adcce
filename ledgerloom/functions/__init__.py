"""Column expressions: periods, times, text, hashes, ids and a user-defined aggregate."""
