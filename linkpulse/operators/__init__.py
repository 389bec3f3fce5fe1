"""Distributed operators: ranking, link counting, redirect resolution, upserts and sketches."""
