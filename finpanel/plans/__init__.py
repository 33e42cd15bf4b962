"""Composite models and the warehouse jobs built from them."""
