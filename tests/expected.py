"""Reference SQL that defines the expected result of each entry point."""

from tenderloom.plans import (
    analyst_sql,
    chains_sql,
    chat_sql,
    collection_sql,
    dumping_sql,
    monitoring_sql,
    niches_sql,
    statistics_sql,
    suppliers_sql,
)
from tenderloom.streaming import results_sql

EXPECTED_SQL = {
    "typed_feed_records": collection_sql.TYPED_FEED_RECORDS,
    "collection_progress": collection_sql.COLLECTION_PROGRESS,
    "collection_backlog": collection_sql.COLLECTION_BACKLOG,
    "collection_summary": collection_sql.COLLECTION_SUMMARY,
    "audit_contract_pages": collection_sql.AUDIT_CONTRACT_PAGES,
    "contract_field_errors": collection_sql.CONTRACT_FIELD_ERRORS,
    "ignored_contract_amendments": collection_sql.IGNORED_CONTRACT_AMENDMENTS,
    "backfill_source_fields": collection_sql.BACKFILL_SOURCE_FIELDS,
    "refresh_contract_stats": statistics_sql.REFRESH_CONTRACT_STATS,
    "incremental_stats_refresh": statistics_sql.INCREMENTAL_STATS_REFRESH,
    "ktru_monthly_stats": statistics_sql.KTRU_MONTHLY_STATS,
    "okpd2_monthly_stats": statistics_sql.OKPD2_MONTHLY_STATS,
    "top_stats_report": statistics_sql.TOP_STATS_REPORT,
    "classifier_price_profile": statistics_sql.CLASSIFIER_PRICE_PROFILE,
    "market_win_rates": statistics_sql.MARKET_WIN_RATES,
    "spend_rollup": statistics_sql.SPEND_ROLLUP,
    "low_competition_niches": niches_sql.LOW_COMPETITION_NICHES,
    "refresh_target_niches": niches_sql.REFRESH_TARGET_NICHES,
    "eligible_contracts": niches_sql.ELIGIBLE_CONTRACTS,
    "contract_eligibility_funnel": niches_sql.CONTRACT_ELIGIBILITY_FUNNEL,
    "market_competition": niches_sql.MARKET_COMPETITION,
    "code_median_ratios": niches_sql.CODE_MEDIAN_RATIOS,
    "niche_refresh_counts": niches_sql.NICHE_REFRESH_COUNTS,
    "niche_supplier_shares": niches_sql.NICHE_SUPPLIER_SHARES,
    "niche_top_winners": niches_sql.NICHE_TOP_WINNERS,
    "flag_toxic_niches": niches_sql.FLAG_TOXIC_NICHES,
    "top_niches_report": niches_sql.TOP_NICHES_REPORT,
    "niche_scorecard": niches_sql.NICHE_SCORECARD,
    "screen_niche_prices": niches_sql.NICHE_PRICE_SCREEN,
    "stale_niches": niches_sql.STALE_NICHES,
    "niche_threshold_sweep": niches_sql.NICHE_THRESHOLD_SWEEP,
    "niche_history": niches_sql.NICHE_HISTORY,
    "niche_demand_trends": niches_sql.NICHE_DEMAND_TRENDS,
    "expiring_niche_contracts": niches_sql.EXPIRING_NICHE_CONTRACTS,
    "check_niche_dumping": dumping_sql.CHECK_NICHE_DUMPING,
    "dumping_sample": dumping_sql.DUMPING_SAMPLE,
    "record_dumping_checks": dumping_sql.RECORD_DUMPING_CHECKS,
    "niche_dumping_means": dumping_sql.NICHE_DUMPING_MEANS,
    "flag_risky_niches": dumping_sql.FLAG_RISKY_NICHES,
    "prune_orphan_checks": dumping_sql.PRUNE_ORPHAN_CHECKS,
    "discount_bands": dumping_sql.DISCOUNT_BANDS,
    "niche_dumping_census": dumping_sql.NICHE_DUMPING_CENSUS,
    "score_code_risk": dumping_sql.CODE_RISKS,
    "backtest_bid_strategies": dumping_sql.BID_STRATEGY_OUTCOMES,
    "repeat_dumpers": dumping_sql.REPEAT_DUMPERS,
    "niche_supplier_margins": dumping_sql.NICHE_SUPPLIER_MARGINS,
    "refresh_supplier_candidates": suppliers_sql.REFRESH_SUPPLIER_CANDIDATES,
    "active_niche_suppliers": suppliers_sql.ACTIVE_NICHE_SUPPLIERS,
    "verify_niches": suppliers_sql.VERIFY_NICHES,
    "supplier_coverage": suppliers_sql.SUPPLIER_COVERAGE,
    "supplier_product_breadth": suppliers_sql.SUPPLIER_PRODUCT_BREADTH,
    "flag_likely_producers": suppliers_sql.FLAG_LIKELY_PRODUCERS,
    "calibrate_producer_rule": suppliers_sql.PRODUCER_RULE_ACCURACY,
    "supplier_profiles": suppliers_sql.SUPPLIER_PROFILES,
    "customer_profiles": suppliers_sql.CUSTOMER_PROFILES,
    "split_purchase_suspects": suppliers_sql.SPLIT_PURCHASE_SUSPECTS,
    "supplier_groups": suppliers_sql.SUPPLIER_GROUPS,
    "group_captured_niches": suppliers_sql.GROUP_CAPTURED_NICHES,
    "monitor_tenders": monitoring_sql.MONITOR_TENDERS,
    "update_active_purchases": monitoring_sql.UPDATE_ACTIVE_PURCHASES,
    "expire_purchases": monitoring_sql.EXPIRE_PURCHASES,
    "validate_notices": monitoring_sql.VALIDATE_NOTICES,
    "watched_markets": monitoring_sql.WATCHED_MARKETS,
    "watchlist_groups": monitoring_sql.WATCHLIST_GROUPS,
    "search_notices": monitoring_sql.SEARCH_NOTICES,
    "match_notices": monitoring_sql.MATCH_NOTICES,
    "due_alerts": monitoring_sql.DUE_ALERTS,
    "append_alert_log": monitoring_sql.APPEND_ALERT_LOG,
    "alert_digest": monitoring_sql.ALERT_DIGEST,
    "rank_alerts_by_risk": monitoring_sql.ALERTS_BY_RISK,
    "record_tender_decisions": monitoring_sql.TENDER_DECISIONS,
    "audit_monitor_recall": monitoring_sql.MONITOR_RECALL,
    "mark_alerted": monitoring_sql.MARK_ALERTED,
    "expire_alert_log": monitoring_sql.EXPIRE_ALERT_LOG,
    "alert_delivery_audit": monitoring_sql.ALERT_DELIVERY_AUDIT,
    "alert_award_outcomes": monitoring_sql.ALERT_AWARD_OUTCOMES,
    "notice_price_anomalies": monitoring_sql.NOTICE_PRICE_ANOMALIES,
    "notice_change_history": monitoring_sql.NOTICE_CHANGE_HISTORY,
    "qualify_niches_from_scratch": chains_sql.QUALIFY_NICHES_FROM_SCRATCH,
    "pages_to_alerts": chains_sql.PAGES_TO_ALERTS,
    "run_analyst_sql": analyst_sql.REGIONAL_OVERVIEW,
    "result_preview": analyst_sql.TERMINATED_CONTRACTS_PREVIEW,
    "contracts_containing": analyst_sql.CONTRACTS_CONTAINING,
    "export_contract_slice": analyst_sql.EXPORT_CONTRACT_SLICE,
    "tender_bid_advice": analyst_sql.TENDER_BID_ADVICE,
    "tender_precedents": analyst_sql.TENDER_PRECEDENTS,
    "normalize_messages": chat_sql.NORMALIZE_MESSAGES,
    "session_context": chat_sql.SESSION_CONTEXT,
    "route_replies": chat_sql.ROUTE_REPLIES,
    "stream_contract_ingest": results_sql.INGESTED_CONTRACTS,
    "stream_monthly_stats": results_sql.MARKET_MONTHS,
    "stream_contract_discounts": results_sql.CONTRACT_DISCOUNTS,
    "stream_notice_monitor": results_sql.NOTICE_ALERTS,
    "stream_niche_activity": results_sql.NICHE_ACTIVITY,
    "stream_chat_memory": results_sql.CHAT_MEMORY,
}
