"""Column-level building blocks: payload codecs, time buckets, money text and orderings."""
