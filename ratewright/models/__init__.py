"""Rating prediction models, with tuning and evaluation utilities."""
