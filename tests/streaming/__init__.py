"""Tests for streaming jobs."""
