"""Tests for the corpus operators. All texts, turns and vectors are synthetic."""
