"""Tests for the brakesight library."""
