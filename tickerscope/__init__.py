"""tickerscope: stock research over whole tables of symbols, as Spark DataFrame jobs.

From landed price bars, news and filing feeds, the package computes technical
indicators and risk scores, fits one random forest per symbol to emit BUY, SELL or
HOLD signals, applies compliance rules, routes symbols to advice or manual review and
writes stage logs, an audit trail and reports.

Layout:

- ``sources``: declared-schema readers for the landed tables, JSON payload
  flattening, and the sinks (stage logs, audit table, JSON Lines export).
- ``functions``: column expressions shared by many operators (symbol
  normalisation, display formatting, trailing periods, risk and signal rules).
- ``operators``: DataFrame-to-DataFrame building blocks, one module per domain.
- ``plans``: end-to-end compositions and the ``(spark, data_dir)`` job entry points.
- ``streaming``: Structured Streaming jobs that keep tables current.
"""

DEFAULT_AS_OF = "2026-12-31"
