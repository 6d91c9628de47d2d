"""Audits of the raw feeds and their monetary amounts, for issues that cleaning does not catch."""
