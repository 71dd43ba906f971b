"""DataFrame operators: panel, rolling technicals, returns, index features, reshapes, positions, quality."""
