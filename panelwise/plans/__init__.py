"""Runnable jobs of the housing-burden study: each takes (spark, data_dir)."""
