"""Learned replacements for the fixed title and degree rules."""
