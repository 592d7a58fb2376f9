"""Shared column expressions for business rules and text handling."""
