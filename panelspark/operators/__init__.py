"""DataFrame operators of the panel: features, preparation, portfolios, metrics."""
