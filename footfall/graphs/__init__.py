"""Iterative graph analysis and pattern mining on the action log: accounts, products, pages and journeys."""
