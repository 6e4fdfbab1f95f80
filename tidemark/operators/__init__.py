"""DataFrame-to-DataFrame transformations. Operators never modify tables."""
