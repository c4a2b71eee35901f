"""Reusable DataFrame transformations that produce exact results under key skew."""
