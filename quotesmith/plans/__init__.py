"""Named queries of the feed, one function per query taking (spark, base folder).

* ``history`` - readers of the landed history, version orders, latest / first / distinct quotes,
  the asset dimension rows and the end-of-day snapshot.
* ``board`` - the current board, listing pages, the daily board history and its churn.
* ``polls`` - per-poll rankings, shares, totals, completeness, gaps and rank movers.
* ``prices`` - hourly and daily trends, daily closes and returns, volume leaders, 24-hour changes.
* ``market`` - categories, correlation with the leader, prices in euros.
* ``quality`` - unusable measures, late landings, new assets, quote gaps, symbol collisions, freshness.
* ``statistics`` - summary statistics, approximate counts and quantiles, the price forecast.
* ``snapshots`` - landed pages encoded back into topic messages.
* ``current`` - the stored current table: constraints, staleness, drift and the batch upsert.
* ``feed`` - the topic log: decoding, rejects, deliveries, offsets, matching, catch-up, consumer reads.
* ``api`` - recorded listing responses: acceptance, decoding, publishing, backfill, implied rates.
* ``details`` - detail documents, the board with logos and the watchlists.
* ``rewrites`` - jobs that write derived tables (the asset dimension, the compacted history).
* ``streams`` - the streaming jobs run to the end of the available input.
"""
