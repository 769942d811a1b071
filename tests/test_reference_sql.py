"""Jobs equal their reference SQL on the test feeds (sf0.01 and the odd copy)."""

import pytest

from opslake.plans import cdc, cdc_sql, lookups, lookups_sql, serving, serving_sql, silver, silver_sql, warehouse
from tests.support import assert_same, duck

CASES = [
    (lookups.detection_context, lookups_sql.DETECTION_CONTEXT_SQL),
    (lookups.command_context, lookups_sql.COMMAND_CONTEXT_SQL),
    (lookups.status_weather_fanout_counts, lookups_sql.STATUS_WEATHER_FANOUT_COUNTS_SQL),
    (lookups.engagement_prior_status_counts, lookups_sql.ENGAGEMENT_PRIOR_STATUS_COUNTS_SQL),
    (lookups.status_weather_asof, lookups_sql.STATUS_WEATHER_ASOF_SQL),
    (lookups.detection_nearest_weather, lookups_sql.DETECTION_NEAREST_WEATHER_SQL),
    (lookups.detection_unit_position, lookups_sql.DETECTION_UNIT_POSITION_SQL),
    (lookups.commands_by_authority, lookups_sql.COMMANDS_BY_AUTHORITY_SQL),
    (lookups.command_actions_masked, lookups_sql.COMMAND_ACTIONS_MASKED_SQL),
    (lookups.latest_unit_status, lookups_sql.LATEST_UNIT_STATUS_SQL),
    (lookups.targets_for_clearance, lookups_sql.TARGETS_FOR_CLEARANCE_SQL),
    (lookups.detections_in_area, lookups_sql.DETECTIONS_IN_AREA_SQL),
    (lookups.fast_foe_detections, lookups_sql.FAST_FOE_DETECTIONS_SQL),
    (lookups.preview_regions, lookups_sql.PREVIEW_REGIONS_SQL),
    (lookups.severe_alerts, lookups_sql.SEVERE_ALERTS_SQL),
    (lookups.recent_severe_alerts, lookups_sql.RECENT_SEVERE_ALERTS_SQL),
    (lookups.current_row_counts, lookups_sql.CURRENT_ROW_COUNTS_SQL),
    (cdc.current_units, cdc_sql.CURRENT_UNITS_SQL),
    (cdc.current_commands, cdc_sql.CURRENT_COMMANDS_SQL),
    (cdc.decode_detection_changes, cdc_sql.DECODE_DETECTION_CHANGES_SQL),
    (cdc.route_changes, cdc_sql.ROUTE_CHANGES_SQL),
    (cdc.change_feed_audit, cdc_sql.CHANGE_FEED_AUDIT_SQL),
    (cdc.quarantine_bad_messages, cdc_sql.QUARANTINE_BAD_MESSAGES_SQL),
    (cdc.current_logistics_mart, cdc_sql.CURRENT_LOGISTICS_MART_SQL),
    (cdc.current_alerts_mart, cdc_sql.CURRENT_ALERTS_MART_SQL),
    (silver.silver_detections, silver_sql.SILVER_DETECTIONS_SQL),
    (silver.silver_regions, silver_sql.SILVER_REGIONS_SQL),
    (silver.silver_units, silver_sql.SILVER_UNITS_SQL),
    (silver.silver_weather_events, silver_sql.SILVER_WEATHER_EVENTS_SQL),
    (silver.silver_unit_status_updates, silver_sql.SILVER_UNIT_STATUS_UPDATES_SQL),
    (silver.silver_supply_status, silver_sql.SILVER_SUPPLY_STATUS_SQL),
    (silver.silver_alerts, silver_sql.SILVER_ALERTS_SQL),
    (silver.silver_commands, silver_sql.SILVER_COMMANDS_SQL),
    (silver.silver_targets, silver_sql.SILVER_TARGETS_SQL),
    (silver.silver_users, silver_sql.SILVER_USERS_SQL),
    (silver.silver_weapons, silver_sql.SILVER_WEAPONS_SQL),
    (silver.silver_sensors, silver_sql.SILVER_SENSORS_SQL),
    (silver.silver_cyber_ew_events, silver_sql.SILVER_CYBER_EW_EVENTS_SQL),
    (silver.silver_engagement_events, silver_sql.SILVER_ENGAGEMENT_EVENTS_SQL),
    (silver.clean_unit_names, silver_sql.CLEAN_UNIT_NAMES_SQL),
    (silver.detection_headings, silver_sql.DETECTION_HEADINGS_SQL),
    (silver.conform_cyber_ew_events, silver_sql.CONFORM_CYBER_EW_EVENTS_SQL),
    (silver.range_violations, silver_sql.RANGE_VIOLATIONS_SQL),
    (silver.label_violations, silver_sql.LABEL_VIOLATIONS_SQL),
    (silver.orphan_references, silver_sql.ORPHAN_REFERENCES_SQL),
    (silver.key_conflicts, silver_sql.KEY_CONFLICTS_SQL),
    (silver.dedupe_alert_history, silver_sql.DEDUPE_ALERT_HISTORY_SQL),
    (serving.hostile_targets, serving_sql.HOSTILE_TARGETS_SQL),
    (serving.high_threat_targets, serving_sql.HIGH_THREAT_TARGETS_SQL),
    (serving.available_units, serving_sql.AVAILABLE_UNITS_SQL),
    (serving.regional_strength, serving_sql.REGIONAL_STRENGTH_SQL),
    (serving.priority_alerts, serving_sql.PRIORITY_ALERTS_SQL),
    (serving.regional_commanders, serving_sql.REGIONAL_COMMANDERS_SQL),
    (serving.resupply_outlook, serving_sql.RESUPPLY_OUTLOOK_SQL),
    (warehouse.mart_history_retention, cdc_sql.MART_HISTORY_RETENTION_SQL),
    (silver.roe_rule_list, silver_sql.ROE_RULE_LIST_SQL),
    (lookups.top_strength_per_region, serving_sql.TOP_STRENGTH_PER_REGION_SQL),
    (lookups.target_min_distance, serving_sql.TARGET_MIN_DISTANCE_SQL),
    (serving.miss_breakdown, serving_sql.MISS_BREAKDOWN_SQL),
    (warehouse.warehouse_engagement_analysis, serving_sql.WAREHOUSE_ENGAGEMENT_ANALYSIS_SQL),
    (warehouse.warehouse_alerts_with_commands, serving_sql.WAREHOUSE_ALERTS_WITH_COMMANDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root).execute(sql).df())
