"""Tests for the general-purpose operators, mostly against pure Python reference implementations."""
