"""Hybrid place recommender combining item-based collaborative filtering with price affinity."""
