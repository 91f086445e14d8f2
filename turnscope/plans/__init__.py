"""Whole jobs and ready-made queries over a folder of input tables."""
