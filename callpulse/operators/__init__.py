"""DataFrame operators: detail tables, rate card, revenue mart, daily and hourly metric tables, detectors."""
