"""Distributions, estimates and fits over events."""
