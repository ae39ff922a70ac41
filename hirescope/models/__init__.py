"""Models trained on silver data. Each predictor has an evaluation report comparing it with a simple baseline."""
