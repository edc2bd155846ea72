"""Tests for the tableprep library."""
