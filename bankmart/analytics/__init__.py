"""Analyses beyond the standard reports: cubes, rankings, customer behaviour and estimates."""
