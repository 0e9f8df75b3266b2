"""The text operators share the Spark session of the other tests."""
