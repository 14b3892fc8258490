"""DataFrame and series transformations, independent of input and output paths."""
