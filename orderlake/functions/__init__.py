"""Column expressions, in :mod:`orderlake.functions.columns`."""
