"""Distributed clustering of many 2D point sets at once, any of which may be very large."""
