"""Spatial analyses: nearest neighbors, grids and weather movement."""
