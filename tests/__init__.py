"""Tests for the tallyproof package."""
