"""DataFrame-to-DataFrame operators: cleaning, summaries, splits, models, metrics, scoring."""
