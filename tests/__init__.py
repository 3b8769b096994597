"""Tests for the halfpast library."""
