"""Training sets, the repeatable split, metrics, least squares and MLlib model comparison."""
