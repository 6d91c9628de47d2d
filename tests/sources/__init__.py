"""Tests for sources and sinks."""
