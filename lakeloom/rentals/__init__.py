"""Vehicle rentals: metrics and reports by day, user, location and vehicle type."""
