"""Trained alternatives to the rule-based logic. Features are point-in-time to prevent data leakage."""
