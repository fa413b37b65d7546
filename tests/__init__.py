"""Tests for the areascore library."""
