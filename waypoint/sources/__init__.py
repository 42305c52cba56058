"""Readers of the raw inputs and writers of published relations."""
