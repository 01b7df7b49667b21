"""Build the star schema from raw records and keep it up to date."""
