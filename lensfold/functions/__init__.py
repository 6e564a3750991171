"""Column functions: paths, vectors and pixels."""
