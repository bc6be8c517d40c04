"""Lazy DataFrame plans that transform the two sources into the reporting tables."""
