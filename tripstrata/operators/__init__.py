"""Reusable DataFrame transformations that stay parallel under data skew."""
