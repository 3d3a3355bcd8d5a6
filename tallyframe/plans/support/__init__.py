"""Help desk reports: ticket cleaning, satisfaction and service levels."""
