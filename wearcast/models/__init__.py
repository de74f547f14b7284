"""Training, scoring and explanation of failure prediction models.

Trained and imported models use the same format, a table with one row per tree node, so they share a scorer and an
explainer.
"""
