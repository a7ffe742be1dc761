"""Utilities that keep joins, windows and graph algorithms distributed under heavy key skew."""
