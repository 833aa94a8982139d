"""Input readers and persistence of stores and results on shared storage."""
