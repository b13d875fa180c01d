"""Column expressions: cleaning, composite features, labels and statistics."""
