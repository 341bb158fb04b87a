"""Table models: DataFrame transformations that build fact, dimension and lookup tables."""
