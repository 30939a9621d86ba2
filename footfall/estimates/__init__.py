"""Approximate analytics using sketches, sampling and hashing to trade a small, known error for much lower cost."""
