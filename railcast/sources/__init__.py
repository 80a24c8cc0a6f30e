"""Readers of landed feeds, dimension files and the arrival store."""
