"""Audience analysis and targeting."""
