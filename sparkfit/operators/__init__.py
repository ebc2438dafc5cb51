"""DataFrame-to-DataFrame operators: cleaning, features, splits, models, metrics."""
