"""Outcome models that demonstrate how the prepared datasets can be used."""
