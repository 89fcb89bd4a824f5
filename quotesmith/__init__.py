"""quotesmith: Spark-native processing of a crypto market-quote feed.

The feed is a topic of JSON snapshot messages (pages of quotes ranked by market
cap), recorded listing API responses, an append-only quote history and a keyed
current-quote table.  Everything here is a plain function from DataFrame to
DataFrame (usable with ``df.transform``), plus streaming jobs built on
Structured Streaming and the named queries in :mod:`quotesmith.plans`.
"""

__all__ = ["schemas", "functions", "operators", "sources", "sinks", "streaming", "plans"]
