"""Co-working reports: occupancy, revenue and cancellations from a booking change log."""
