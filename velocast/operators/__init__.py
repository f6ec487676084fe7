"""DataFrame-in, DataFrame-out operators of the rebalancing engine."""
