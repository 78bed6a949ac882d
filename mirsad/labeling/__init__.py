"""Aspect and polarity labelling for reviews, with pluggable backends."""
