"""Skew-tolerant utilities that stay distributed even when a hot key holds a third of the rows."""
