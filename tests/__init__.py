"""Tests for the solerow library."""
