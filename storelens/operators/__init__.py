"""Core analytics operators: DataFrame transformations that can be chained with `transform`."""
