"""Transformations of reviews, points and clusterings."""
