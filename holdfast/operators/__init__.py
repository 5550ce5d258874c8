"""DataFrame transformations and model training."""
