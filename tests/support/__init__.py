"""Test data and unoptimized reference implementations for validating the Spark jobs."""
