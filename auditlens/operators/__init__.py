"""Transforms over trail DataFrames: detections, profiles, history, graphs, sketches."""
