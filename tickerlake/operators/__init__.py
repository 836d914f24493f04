"""DataFrame-to-DataFrame operators: prices, mentions, sentiment, messages."""
