"""The monthly load and the jobs composed from it."""
