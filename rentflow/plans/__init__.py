"""Query plans over the rental tables: reports, checks, analytics and models."""
