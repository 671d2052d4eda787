"""Query-level plans: revenue reports, heatmaps, base summaries, detector views, alerts and boards."""
