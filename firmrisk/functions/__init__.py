"""Column expressions and tail probabilities for test statistics."""
