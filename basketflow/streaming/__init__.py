"""The order event stream: decoding, per-order summaries, alerts and totals."""
