"""Registry of jobs and reports exposed as CLI subcommands under their function names."""

from __future__ import annotations

from sparkledger.models import anomalies, forecast, fraud, segments
from sparkledger.models import loans as loan_models
from sparkledger.plans.countries import files as country_files
from sparkledger.plans.countries import report as country_report
from sparkledger.plans.customers import (
    changes,
    consolidation,
    history,
    intake,
    reports,
    search,
)
from sparkledger.plans.feeds import json_feeds, schema_audit, squads
from sparkledger.plans.ledger import close, statements, transfers
from sparkledger.plans.loans import book, collection, reminders, repricing
from sparkledger.plans.payments import activity, estimates, network
from sparkledger.plans.rules import jobs as rule_jobs
from sparkledger.plans.rules import previews
from sparkledger.plans.services import details, security, traffic
from sparkledger.plans.tables import controls, extract, listings
from sparkledger.plans.webapp import conversions, events
from sparkledger.streaming import records as record_streams
from sparkledger.streaming import services as service_streams
from sparkledger.streaming import transfers as transfer_streams
from sparkledger.streaming import webapp as webapp_streams

COMMANDS = (
    rule_jobs.senior_discount_job,
    rule_jobs.vip_promotion_job,
    rule_jobs.monthly_interest_job,
    rule_jobs.department_bonus_job,
    rule_jobs.rule_change_log,
    previews.interest_compounding,
    previews.payroll_bonus_cost,
    transfers.transfer_funds_job,
    transfers.transfer_replay,
    transfers.transfer_replay_strict,
    statements.account_statement,
    statements.ledger_reconciliation,
    close.month_end_close,
    activity.transfer_netting,
    activity.double_submissions,
    activity.transfer_velocity,
    activity.top_payees,
    activity.dormant_accounts,
    activity.liquidity_need,
    activity.transfer_corridor_totals,
    estimates.approx_amount_quantiles,
    estimates.transfer_audit_sample,
    network.settlement_groups,
    network.account_rank,
    network.funds_trace,
    network.transfer_rings,
    intake.customer_load_job,
    intake.constraint_check,
    intake.customers_after_inserts,
    changes.customer_upsert,
    changes.customer_delete,
    changes.keyed_rate_update,
    changes.customer_snapshot_diff,
    history.customer_history,
    history.transfer_sender_as_of,
    search.customers_with_loans,
    search.customers_without_accounts,
    search.match_example,
    search.similar_customers,
    consolidation.customer_consolidation_job,
    search.customer_search_job,
    reports.customer_position,
    reports.deposits_by_country,
    reports.customer_json_export,
    reminders.loan_reminder_job,
    reminders.reminder_digest,
    book.loan_ageing,
    book.instalment_calendar,
    book.loan_owner_lookup,
    collection.instalment_collection_job,
    repricing.loan_repricing_job,
    country_report.country_report_job,
    country_files.country_record_job,
    country_files.country_list_scan,
    country_files.country_lookup_job,
    country_files.country_source_mismatch,
    details.account_detail_job,
    details.loan_detail_job,
    security.authenticate_job,
    security.access_audit_job,
    security.token_coverage,
    security.foreign_account_access,
    traffic.approx_active_clients,
    traffic.approx_hot_paths,
    json_feeds.posts_ingest_job,
    json_feeds.student_score_job,
    json_feeds.cohort_status_job,
    json_feeds.office_rent_job,
    json_feeds.book_list_job,
    schema_audit.feed_schema_audit_job,
    squads.player_score_job,
    squads.squad_merge_job,
    conversions.currency_convert_job,
    events.current_counters,
    events.current_logins,
    events.counter_history,
    events.login_sessions,
    controls.table_row_counts,
    controls.orphan_references,
    listings.sorted_account_pages,
    listings.account_page_job,
    listings.account_json_export,
    listings.account_text_report,
    extract.account_extract_job,
    webapp_streams.event_counter_stream,
    webapp_streams.login_state_stream,
    webapp_streams.ui_visit_stream,
    transfer_streams.transfer_intake_stream,
    transfer_streams.transfer_settlement_stream,
    record_streams.customer_merge_stream,
    record_streams.posts_upsert_stream,
    service_streams.request_window_stream,
    service_streams.failed_login_stream,
    loan_models.loan_default_model,
    loan_models.emi_estimate_model,
    segments.customer_segments,
    forecast.transfer_volume_forecast,
    anomalies.transfer_anomaly_scores,
    fraud.transfer_fraud_model,
)
