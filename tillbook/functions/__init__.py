"""Column expressions for parsing numbers, normalising labels, and building keys and week maps."""
