"""End-to-end jobs. Each takes a Spark session and the folder of landed tables."""
