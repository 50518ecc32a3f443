"""DataFrame-in, DataFrame-out operators of the dispatch engine."""
