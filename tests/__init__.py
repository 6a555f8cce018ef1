"""Tests for the hertzline library."""
