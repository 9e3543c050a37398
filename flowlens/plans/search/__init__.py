"""Saved queries and the JSON search requests that run against them."""
