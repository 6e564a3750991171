"""End-to-end jobs: featurize a folder, reduce features, export results."""
