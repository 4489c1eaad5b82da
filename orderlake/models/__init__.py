"""Models trained on order lines. Models with a cutoff never train on rows after it."""
