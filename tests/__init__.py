"""Tests for the chartlake package."""
