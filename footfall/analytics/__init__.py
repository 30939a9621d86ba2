"""Exact analyses of the click log: traffic, audience, catalogue, purchases, pages and search."""
