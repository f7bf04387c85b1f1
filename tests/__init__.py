"""Tests for the basketflow library."""
