"""Schemas and column expressions shared by every operator."""
