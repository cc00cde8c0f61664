"""Business logic for each table and report, as DataFrame-to-DataFrame transformations."""
