"""Tests for the library, run on a local Spark session."""
