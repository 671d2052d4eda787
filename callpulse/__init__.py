"""callpulse: revenue and call-quality analytics for an AI call / WhatsApp agent, on Spark.

The library turns raw call and WhatsApp delivery records plus a per-organization rate card into
a priced, atomic revenue mart and month-to-date revenue reports, and watches five service metrics
(volume, completion rate, quality rate, short-call rate, call duration) per organization and country
for anomalies against yesterday, last week and the same-weekday mean.

Every operator is a plain function on DataFrames with an explicit evaluation time, so a result can
be replayed for any moment, in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
