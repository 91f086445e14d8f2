"""Continuously maintained rollups and daily scores over streaming feeds."""
