"""Structured Streaming jobs over the landing zone and over delivered bronze rows."""
