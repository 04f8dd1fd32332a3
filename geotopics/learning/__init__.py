"""Machine learning models trained on posts and points."""
