"""Reusable DataFrame -> DataFrame operators the analyses are built from."""
