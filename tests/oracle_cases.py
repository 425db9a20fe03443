"""Queries paired with the SQL statement of what they return."""

from tickerscope.operators import (audit, backtest, bars, compliance, coverage, filings, news,
                                   portfolio, reports, risk, training)
from tickerscope.plans import charts, jobs, research, series

CASES = {
    "bars_ingest": (jobs.bars_ingest, bars.CURATED_BARS_SQL),
    "bars_merge": (jobs.bars_merge, bars.CURATED_BARS_ALL_DATES_SQL),
    "bars_stream_merge": (jobs.bars_stream_merge, bars.CURATED_BARS_ALL_DATES_SQL),
    "bars_quarantine": (jobs.bars_quarantine, bars.BARS_QUARANTINE_SQL),
    "complete_bars": (jobs.complete_bars, bars.COMPLETE_BARS_SQL),
    "lookback_bars": (jobs.lookback_bars, bars.LOOKBACK_BARS_ONE_YEAR_SQL),
    "market_snapshot": (jobs.market_snapshot, bars.MARKET_SNAPSHOT_SQL),
    "resampled_bars": (jobs.resampled_bars, bars.WEEKLY_BARS_SQL),
    "sma_partial_series": (jobs.sma_partial_series, series.SMA_PARTIAL_SERIES_SQL),
    "sma_full_series": (jobs.sma_full_series, series.SMA_FULL_SERIES_SQL),
    "gain_loss_series": (jobs.gain_loss_series, series.GAIN_LOSS_SERIES_SQL),
    "rsi_guarded_series": (jobs.rsi_guarded_series, series.RSI_GUARDED_SERIES_SQL),
    "rsi_strict_series": (jobs.rsi_strict_series, series.RSI_STRICT_SERIES_SQL),
    "simple_returns": (jobs.simple_returns, series.SIMPLE_RETURNS_SQL),
    "log_returns": (jobs.log_returns, series.LOG_RETURNS_SQL),
    "volatility_partial_series": (jobs.volatility_partial_series,
                                  series.VOLATILITY_PARTIAL_SERIES_SQL),
    "volatility_full_series": (jobs.volatility_full_series, series.VOLATILITY_FULL_SERIES_SQL),
    "forward_returns": (jobs.forward_returns, series.FORWARD_RETURNS_SQL),
    "direction_labels": (jobs.direction_labels, series.DIRECTION_LABELS_SQL),
    "ema_series": (jobs.ema_series, series.EMA_SERIES_SQL),
    "macd_line_series": (jobs.macd_line_series, series.MACD_LINE_SERIES_SQL),
    "macd_histogram_series": (jobs.macd_histogram_series, series.MACD_HISTOGRAM_SERIES_SQL),
    "top_news": (jobs.top_news, news.TOP_NEWS_SQL),
    "news_digest_run": (jobs.news_digest_run, news.NEWS_DIGEST_SQL),
    "news_lines": (jobs.news_lines, news.NEWS_LINES_SQL),
    "article_catalog": (jobs.article_catalog, news.ARTICLE_CATALOG_SQL),
    "news_matches": (jobs.news_matches, news.NEWS_MATCHES_SQL),
    "filings_filter": (jobs.filings_filter, filings.FILINGS_FILTER_SQL),
    "recent_filings": (jobs.recent_filings, filings.RECENT_FILINGS_SQL),
    "filings_digest_run": (jobs.filings_digest_run, filings.FILINGS_DIGEST_SQL),
    "filing_lines": (jobs.filing_lines, filings.FILING_LINES_SQL),
    "audit_dedupe": (jobs.audit_dedupe, audit.AUDIT_DEDUPE_SQL),
    "latest_decisions": (jobs.latest_decisions, audit.LATEST_DECISIONS_SQL),
    "review_queue": (jobs.review_queue, audit.REVIEW_QUEUE_SQL),
    "decision_routes": (jobs.decision_routes, audit.DECISION_ROUTES_SQL),
    "compliance_summary": (jobs.compliance_summary, audit.COMPLIANCE_SUMMARY_SQL),
    "risk_limit_lookup": (jobs.risk_limit_lookup, audit.RISK_LIMIT_LOOKUP_SQL),
    "compliance_recheck": (jobs.compliance_recheck, audit.COMPLIANCE_RECHECK_SQL),
    "data_coverage": (jobs.data_coverage, coverage.DATA_COVERAGE_SQL),
    "missing_symbols": (jobs.missing_symbols, coverage.MISSING_SYMBOLS_SQL),
    "restricted_flags": (jobs.restricted_flags, compliance.RESTRICTED_FLAGS_SQL),
    "risk_snapshot": (jobs.risk_snapshot, risk.RISK_SNAPSHOT_SQL),
    "risk_components": (jobs.risk_components, risk.RISK_COMPONENTS_SQL),
    "indicator_table": (jobs.indicator_table, reports.INDICATOR_TABLE_SQL),
    "training_set": (jobs.training_set, training.TRAINING_SET_SQL),
    "chronological_split": (jobs.chronological_split, training.CHRONOLOGICAL_SPLIT_SQL),
    "standardized_features": (jobs.standardized_features, training.STANDARDIZED_FEATURES_SQL),
    "scoring_rows": (jobs.scoring_rows, training.SCORING_ROWS_SQL),
    "price_chart": (jobs.price_chart, charts.PRICE_CHART_TWO_YEARS_DAILY_SQL),
    "chart_requests_run": (jobs.chart_requests_run, charts.CHART_REQUESTS_SQL),
    "payload_news_digest": (jobs.payload_news_digest, news.PAYLOAD_NEWS_DIGEST_SQL),
    "payload_filings_digest": (jobs.payload_filings_digest, filings.PAYLOAD_FILINGS_DIGEST_SQL),
    "context_assembly": (jobs.context_assembly, research.CONTEXT_ASSEMBLY_SQL),
    "feed_quality": (jobs.feed_quality, bars.FEED_QUALITY_SQL),
    "bar_gaps": (jobs.bar_gaps, coverage.BAR_GAPS_SQL),
    "risk_history": (jobs.risk_history, risk.RISK_HISTORY_SQL),
    "decision_outcomes": (jobs.decision_outcomes, backtest.DECISION_OUTCOMES_SQL),
    "filing_reactions": (jobs.filing_reactions, backtest.FILING_REACTIONS_SQL),
    "outdated_decisions": (jobs.outdated_decisions, backtest.OUTDATED_DECISIONS_SQL),
    "news_mention_features": (jobs.news_mention_features, news.NEWS_MENTION_FEATURES_SQL),
    "decision_changes": (jobs.decision_changes, audit.DECISION_CHANGES_SQL),
    "return_correlations": (jobs.return_correlations, portfolio.RETURN_CORRELATIONS_SQL),
    "portfolio_simulation": (jobs.portfolio_simulation, portfolio.PORTFOLIO_SIMULATION_SQL),
    "news_activity": (jobs.news_activity, news.NEWS_ACTIVITY_SQL),
}
