"""Standard reports on the star schema."""
