"""Model training and scoring on event data."""
