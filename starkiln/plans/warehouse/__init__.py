"""Relational warehouse: taxi and food-delivery star schemas as typed tables with validated keys."""
