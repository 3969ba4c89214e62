"""Readers for raw feed files as they are delivered."""
