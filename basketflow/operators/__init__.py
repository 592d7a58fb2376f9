"""Reusable relational operators built on the DataFrame API."""
