"""Tests for starkiln."""
