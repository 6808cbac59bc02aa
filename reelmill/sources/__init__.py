"""Read input data and publish tables and models to shared storage."""
