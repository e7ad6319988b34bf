"""Preparation of training text: language, quality, de-duplication, mixing,
packing and token storage as Spark jobs."""
