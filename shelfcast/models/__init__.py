"""MLlib models and their training."""
