"""Restartable jobs that persist and validate their plan before applying it."""
