"""Tests for the tillsight library."""
