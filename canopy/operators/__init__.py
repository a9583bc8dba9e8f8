"""Reusable DataFrame operators: reshape, key resolution, top-k, profiles."""
