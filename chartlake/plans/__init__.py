"""Domain transformations: DataFrames in, DataFrames out."""
