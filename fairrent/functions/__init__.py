"""Column expressions: cleaning, parsing, geometry, hashing and tail probabilities."""
