"""Table operators: feature cleaning, PCA, inference, neighbours, joins."""
