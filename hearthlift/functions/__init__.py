"""Scalar expression builders. They take and return Spark SQL strings, so expressions compose and run in the JVM."""
