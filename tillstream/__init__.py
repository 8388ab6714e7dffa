"""tillstream: a Spark warehouse for a real-time shop.

It turns landed message topics (an app behaviour log and database change
logs) into routed dimension tables, detail facts, windowed traffic and trade
summaries and user profile labels.  Every operator is a DataFrame function;
jobs in ``tillstream.plans`` compose them over the landed tables, and
``tillstream.streaming`` runs the stateful ones on Structured Streaming.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
