"""Tests for martwright."""
