"""Tests for the textmood library."""
