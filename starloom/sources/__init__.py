"""Readers for the warehouse's inputs: typed bronze extracts and delivered CSV lines."""
