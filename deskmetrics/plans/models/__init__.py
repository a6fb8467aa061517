"""Models trained on help desk history. Each job saves its model and evaluation metrics."""
