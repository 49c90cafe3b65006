"""Shared test data builders, reference implementations and assertions."""
