"""Tests for the lapwise library."""
