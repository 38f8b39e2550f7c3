"""Models fitted with Spark ML, which can be saved, loaded and applied to tables and streams."""
