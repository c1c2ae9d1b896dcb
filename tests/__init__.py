"""Tests for the hazemart library."""
