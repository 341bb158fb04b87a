"""Analytical reports over the music and arrivals star schemas."""
