"""DataFrame -> DataFrame analytics: summaries, quality, history windows, profiles, models."""
