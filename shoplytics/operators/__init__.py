"""DataFrame to DataFrame steps: aggregates, history, features, ranking, model."""
