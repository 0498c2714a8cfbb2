"""Maps each built-in query with an exact expected result to its reference SQL."""

from fleetloom.plans.audits import queries as audits
from fleetloom.plans.audits import sql as audits_sql
from fleetloom.plans.calibrations import queries as calibrations
from fleetloom.plans.calibrations import sql as calibrations_sql
from fleetloom.plans.changes import queries as changes
from fleetloom.plans.changes import sql as changes_sql
from fleetloom.plans.cleaning import queries as cleaning
from fleetloom.plans.cleaning import sql as cleaning_sql
from fleetloom.plans.duplicates import queries as duplicates
from fleetloom.plans.duplicates import sql as duplicates_sql
from fleetloom.plans.extraction import queries as extraction
from fleetloom.plans.extraction import sql as extraction_sql
from fleetloom.plans.makers import queries as makers
from fleetloom.plans.makers import sql as makers_sql
from fleetloom.plans.profiles import queries as profile
from fleetloom.plans.profiles import sql as profile_sql
from fleetloom.plans.reports import queries as reports
from fleetloom.plans.reports import sql as reports_sql
from fleetloom.plans.settings import queries as settings
from fleetloom.plans.settings import sql as settings_sql
from fleetloom.plans.steps import queries as steps
from fleetloom.plans.steps import sql as steps_sql
from fleetloom.streaming import queries as streams
from fleetloom.streaming import sql as streams_sql

EXACT_QUERIES = {
    profile.profile_full_refresh: profile_sql.STORED_PROFILE,
    profile.profile_build_local_times: profile_sql.PROFILE_IN_LOCAL_TIME,
    profile.profile_one_row_per_vehicle: profile_sql.ONE_ROW_PER_VEHICLE,
    profile.profile_publish_by_partner: profile_sql.PROFILE_TOTALS_BY_PARTNER,
    profile.profile_incremental_upsert: profile_sql.UPSERTED_PROFILE,
    profile.refresh_preflight_checks: profile_sql.PREFLIGHT_RESULTS,
    profile.partner_vehicle_roster: profile_sql.PARTNER_ROSTER,
    profile.client_manager_names: profile_sql.CLIENT_MANAGERS,
    profile.vehicle_sim_provider: profile_sql.VEHICLE_NETWORKS,
    profile.vehicle_fuel_calibrations: profile_sql.VEHICLE_CALIBRATIONS,
    profile.vehicle_device_model: profile_sql.VEHICLE_DEVICES,
    profile.vehicle_effective_threshold: profile_sql.VEHICLE_THRESHOLDS,
    profile.vehicle_status_bowser_flags: profile_sql.VEHICLE_LABELS,
    extraction.source_query_extract: extraction_sql.CLIENTS_OF_PARTNER,
    extraction.closed_account_purge: extraction_sql.PURGE_COUNTS,
    cleaning.entity_null_scrub: cleaning_sql.SCRUBBED_VEHICLES,
    cleaning.entity_local_times: cleaning_sql.VEHICLE_LOCAL_TIMES,
    cleaning.registration_date_parse: cleaning_sql.REGISTRATION_TIMES,
    cleaning.whole_number_quarantine: cleaning_sql.INTEGER_VALIDATION_RESULTS,
    makers.maker_canonical_names: makers_sql.CANONICAL_MAKERS,
    makers.maker_token_frequencies: makers_sql.TOKEN_FREQUENCIES,
    makers.maker_rule_audit: makers_sql.RULE_MATCH_COUNTS,
    makers.maker_spelling_clusters: makers_sql.SPELLING_CLUSTERS,
    settings.latest_device_threshold: settings_sql.CURRENT_THRESHOLDS,
    settings.settings_typed_load: settings_sql.TYPED_SETTINGS,
    settings.settings_key_census: settings_sql.JSON_KEY_SUMMARY,
    settings.threshold_validity_periods: settings_sql.THRESHOLD_PERIODS,
    settings.threshold_asof_change: settings_sql.THRESHOLDS_AS_OF_CHANGES,
    settings.settings_history_compaction: settings_sql.COMPACTION_COUNTS,
    calibrations.calibration_tanks_flatten: calibrations_sql.TANKS,
    calibrations.calibration_curve_check: calibrations_sql.CURVE_VALIDATION_RESULTS,
    calibrations.tank_capacity_outliers: calibrations_sql.CAPACITY_OUTLIERS,
    calibrations.data_type_bundle_rules: calibrations_sql.BUNDLE_RULES,
    audits.source_column_profile: audits_sql.COLUMN_PROFILE,
    audits.orphan_reference_audit: audits_sql.FOREIGN_KEY_AUDIT,
    audits.join_fanout_audit: audits_sql.PROFILE_FANOUT,
    audits.ownership_mismatch_audit: audits_sql.OWNERSHIP_MISMATCHES,
    audits.vehicle_timeline_violations: audits_sql.LIFECYCLE_VIOLATIONS,
    audits.shared_device_overlaps: audits_sql.DEVICE_OVERLAPS,
    audits.refresh_staleness_report: audits_sql.REFRESH_STALENESS,
    changes.entity_change_merge: changes_sql.VEHICLES_AFTER_MERGE,
    changes.entity_snapshot_diff: changes_sql.SNAPSHOT_DIFFERENCES,
    changes.vehicle_assignment_history: changes_sql.ASSIGNMENT_VERSIONS,
    changes.late_change_audit: changes_sql.DELIVERY_AUDIT,
    changes.fleet_snapshot_backfill: changes_sql.STATUS_COUNTS_BY_RUN,
    reports.fleet_composition_cube: reports_sql.COMPOSITION_CUBE,
    reports.top_models_per_maker: reports_sql.TOP_MODELS,
    reports.provider_device_status_matrix: reports_sql.STATUS_BY_NETWORK_AND_DEVICE,
    reports.idle_sim_cost: reports_sql.IDLE_SIMS,
    reports.document_expiry_alerts: reports_sql.EXPIRING_DOCUMENTS,
    reports.client_fleet_scorecard: reports_sql.CLIENT_SCORECARDS,
    reports.manager_portfolio: reports_sql.MANAGER_RANKING,
    reports.reseller_chain_rollup: reports_sql.RESELLER_ROLLUP,
    reports.monthly_active_fleet: reports_sql.MONTHLY_FLEET,
    reports.activation_cohort_retention: reports_sql.COHORT_RETENTION,
    reports.activation_lead_time: reports_sql.LEAD_TIMES,
    reports.vehicle_survival_curve: reports_sql.SURVIVAL_CURVES,
    duplicates.duplicate_vehicle_survivors: duplicates_sql.PLATE_GOLDEN_RECORDS,
    duplicates.vehicle_identity_clusters: duplicates_sql.IDENTITY_CLUSTERS,
    duplicates.similar_client_names: duplicates_sql.SIMILAR_CLIENTS,
    streams.stream_change_ingest: streams_sql.INGESTED_CHANGES,
    streams.stream_profile_upsert: profile_sql.PROFILE_OF_MERGED_VEHICLES,
    streams.stream_status_transitions: streams_sql.STATUS_TRANSITIONS,
    streams.stream_client_live_counts: streams_sql.CLIENT_VEHICLE_COUNTS,
    streams.stream_latest_threshold: streams_sql.FINAL_THRESHOLDS,
    streams.stream_settings_window_counts: streams_sql.WRITES_PER_WINDOW,
    streams.stream_settings_sessions: streams_sql.TUNING_SESSIONS,
    streams.stream_change_settings_match: streams_sql.EDITS_WITH_SETTINGS,
    steps.scanned_calibrations: steps_sql.SCANNED_CALIBRATIONS,
    steps.queried_users: steps_sql.USERS,
    steps.loaded_source_sizes: steps_sql.LOADED_SOURCE_ROW_COUNTS,
    steps.partner_clients: steps_sql.PARTNER_CLIENTS,
    steps.clients_under_profile_names: steps_sql.CLIENTS_WITH_RENAMED_COLUMNS,
    steps.clients_without_contacts: steps_sql.CLIENTS_WITHOUT_CONTACTS,
    steps.needed_vehicle_columns: steps_sql.REQUIRED_VEHICLE_COLUMNS,
    steps.bowser_flags: steps_sql.BOWSER_FLAGS,
    steps.spreadsheet_flags: steps_sql.SPREADSHEET_FLAGS,
    steps.calibrations_with_clients: steps_sql.CALIBRATIONS_WITH_CLIENTS,
    steps.vehicles_with_clients: steps_sql.VEHICLES_WITH_CLIENTS,
    steps.zonal_manager_names: steps_sql.ZONAL_MANAGER_NAMES,
    steps.account_manager_names: steps_sql.ACCOUNT_MANAGER_NAMES,
    steps.vehicles_with_sims: steps_sql.VEHICLES_WITH_SIMS,
    steps.sims_with_providers: steps_sql.SIMS_WITH_PROVIDERS,
    steps.vehicles_with_calibrations: steps_sql.VEHICLES_WITH_CALIBRATIONS,
    steps.devices_with_models: steps_sql.DEVICES_WITH_MODELS,
    steps.vehicles_with_devices: steps_sql.VEHICLES_WITH_DEVICES,
    steps.vehicles_with_thresholds: steps_sql.VEHICLES_WITH_THRESHOLDS,
    steps.newest_vehicle_edit: steps_sql.VEHICLE_HIGH_WATER_MARK,
    steps.extract_sizes: steps_sql.EXTRACT_ROW_COUNTS,
    steps.winning_settings: steps_sql.LATEST_SETTINGS,
    steps.normalized_makers: steps_sql.NORMALIZED_MAKERS,
    steps.makers_without_noise: steps_sql.MAKERS_WITHOUT_NOISE,
    steps.matched_makers: steps_sql.MATCHED_MAKERS,
    steps.measures_without_nan: steps_sql.MEASURES_WITHOUT_NAN,
    steps.clients_without_null_tokens: steps_sql.CLIENTS_WITHOUT_NULL_TOKENS,
    steps.device_thresholds_or_default: steps_sql.DEVICE_THRESHOLDS_OR_DEFAULT,
    steps.vehicle_instants: steps_sql.VEHICLE_TIMESTAMPS,
    steps.lenient_registration_times: steps_sql.LENIENT_REGISTRATION_TIMES,
    steps.local_settings_times: steps_sql.LOCAL_SETTINGS_TIMES,
    steps.stamped_vehicles: steps_sql.VEHICLES_WITH_AUDIT_TIMESTAMPS,
    steps.status_labels: steps_sql.STATUS_LABELS,
    steps.vehicle_whole_numbers: steps_sql.VEHICLE_INTEGER_VALUES,
    steps.device_thresholds: steps_sql.DEVICE_THRESHOLDS,
    steps.canonical_makers_and_makes: steps_sql.CANONICAL_MAKERS_AND_MAKES,
    profile.partner_profile: profile_sql.PARTNER_PROFILE,
    steps.refresh_row_counts: steps_sql.REFRESH_ROW_COUNTS,
}
