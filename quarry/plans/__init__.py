"""The three pipelines (trips, videos, rentals) and their reports, composed from the operators."""
