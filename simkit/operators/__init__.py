"""DataFrame-to-DataFrame operators: pairing, moments, correlation, ranking, bags and text."""
