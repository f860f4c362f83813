"""Reference SQL for the jobs whose result SQL can state: the test oracle.

Each entry is DuckDB SQL over views named after the raw tables.  It states
independently what a job returns; the tests run it and compare its rows with
the Spark job's on the same tables.  Jobs whose result is an estimate, or
which need a stream or an outside service, have no entry.
"""

from __future__ import annotations

from tidemark.plans import actors, basketball, devices, matches, traffic, visitors, web

ORACLE_SQL: dict[str, str] = {
    "film_cast_at_release": actors.FILM_CAST_AT_RELEASE_SQL,
    "player_relationship_edges": basketball.PLAYER_RELATIONSHIP_EDGES_SQL,
    "page_goal_conversion": web.PAGE_GOAL_CONVERSION_SQL,
    "medal_win_rates": matches.MEDAL_WIN_RATES_SQL,
    "actor_separation": actors.ACTOR_SEPARATION_SQL,
    "anonymous_hits_identity": visitors.ANONYMOUS_HITS_IDENTITY_SQL,
    "goal_conversion_sources": visitors.GOAL_CONVERSION_SOURCES_SQL,
    "session_page_flow": traffic.SESSION_PAGE_FLOW_SQL,
    "traffic_health_stream": traffic.TRAFFIC_HEALTH_STREAM_SQL,
    "team_season_standings": basketball.TEAM_SEASON_STANDINGS_SQL,
    "team_home_away_record": basketball.TEAM_HOME_AWAY_RECORD_SQL,
    "most_wins_team": basketball.MOST_WINS_TEAM_SQL,
    "team_best_90_game_stretch": basketball.TEAM_BEST_90_GAME_STRETCH_SQL,
    "player_season_totals": basketball.PLAYER_SEASON_TOTALS_SQL,
    "longest_scoring_streak": basketball.LONGEST_SCORING_STREAK_SQL,
    "most_points_player_team": basketball.MOST_POINTS_PLAYER_TEAM_SQL,
    "most_points_player_season": basketball.MOST_POINTS_PLAYER_SEASON_SQL,
    "game_stats_grouping_sets": basketball.GAME_STATS_GROUPING_SETS_SQL,
    "game_details_validation": basketball.GAME_DETAILS_VALIDATION_SQL,
    "fct_game_details_load": basketball.FCT_GAME_DETAILS_LOAD_SQL,
    "player_seasons_cumulated": basketball.PLAYER_SEASONS_CUMULATED_SQL,
    "player_state_changes": basketball.PLAYER_STATE_CHANGES_SQL,
    "players_activity_scd": basketball.PLAYERS_ACTIVITY_SCD_SQL,
    "match_tables_ingest": matches.MATCH_TABLES_INGEST_SQL,
    "match_star_join_build": matches.MATCH_STAR_JOIN_BUILD_SQL,
    "top_player_avg_kills": matches.TOP_PLAYER_AVG_KILLS_SQL,
    "most_played_playlist": matches.MOST_PLAYED_PLAYLIST_SQL,
    "most_played_map": matches.MOST_PLAYED_MAP_SQL,
    "top_map_for_killing_spree": matches.TOP_MAP_FOR_KILLING_SPREE_SQL,
    "player_kill_death_ratio": matches.PLAYER_KILL_DEATH_RATIO_SQL,
    "map_medal_classification_counts": matches.MAP_MEDAL_CLASSIFICATION_COUNTS_SQL,
    "medal_top_players": matches.MEDAL_TOP_PLAYERS_SQL,
    "match_tables_validation": matches.MATCH_TABLES_VALIDATION_SQL,
    "actors_cumulative_backfill": actors.ACTORS_CUMULATIVE_BACKFILL_SQL,
    "actors_cumulative_step": actors.ACTORS_CUMULATIVE_STEP_SQL,
    "actors_yearly_roll": actors.ACTORS_YEARLY_ROLL_SQL,
    "actor_state_changes": actors.ACTOR_STATE_CHANGES_SQL,
    "actor_quality_class_counts": actors.ACTOR_QUALITY_CLASS_COUNTS_SQL,
    "actors_history_scd_backfill": actors.ACTORS_HISTORY_SCD_BACKFILL_SQL,
    "actors_history_scd_step": actors.ACTORS_HISTORY_SCD_STEP_SQL,
    "actors_history_scd_roll": actors.ACTORS_HISTORY_SCD_ROLL_SQL,
    "actor_films_validation": actors.ACTOR_FILMS_VALIDATION_SQL,
    "web_events_dedupe": web.WEB_EVENTS_DEDUPE_SQL,
    "web_events_validation": web.WEB_EVENTS_VALIDATION_SQL,
    "host_top_referrers": web.HOST_TOP_REFERRERS_SQL,
    "host_best_7_day_hits": web.HOST_BEST_7_DAY_HITS_SQL,
    "host_browser_grouping_sets": web.HOST_BROWSER_GROUPING_SETS_SQL,
    "host_activity_reduced_backfill": web.HOST_ACTIVITY_REDUCED_BACKFILL_SQL,
    "host_activity_reduced_step": web.HOST_ACTIVITY_REDUCED_STEP_SQL,
    "host_monthly_totals": web.HOST_MONTHLY_TOTALS_SQL,
    "user_daily_state_changes": web.USER_DAILY_STATE_CHANGES_SQL,
    "user_longest_active_streak": web.USER_LONGEST_ACTIVE_STREAK_SQL,
    "user_weekly_retention": web.USER_WEEKLY_RETENTION_SQL,
    "device_browser_daily_active": devices.DEVICE_BROWSER_DAILY_ACTIVE_SQL,
    "user_devices_cumulated_backfill": devices.USER_DEVICES_CUMULATED_BACKFILL_SQL,
    "user_devices_cumulated_step": devices.USER_DEVICES_CUMULATED_STEP_SQL,
    "user_devices_daily_roll": devices.USER_DEVICES_DAILY_ROLL_SQL,
    "device_datelist_int": devices.DEVICE_DATELIST_INT_SQL,
    "device_activity_windows": devices.DEVICE_ACTIVITY_WINDOWS_SQL,
    "traffic_parse": traffic.TRAFFIC_PARSE_SQL,
    "ips_to_resolve": traffic.IPS_TO_RESOLVE_SQL,
    "traffic_sessions_stream": traffic.TRAFFIC_SESSIONS_STREAM_SQL,
    "host_session_metrics_stream": traffic.HOST_SESSION_METRICS_STREAM_SQL,
    "host_pattern_session_average": traffic.HOST_PATTERN_SESSION_AVERAGE_SQL,
    "compare_hosts_sessions": traffic.COMPARE_HOSTS_SESSIONS_SQL,
    "country_host_sessions": traffic.COUNTRY_HOST_SESSIONS_SQL,
    "traffic_late_events_report": traffic.TRAFFIC_LATE_EVENTS_REPORT_SQL,
    "traffic_geo_enrichment_stream": traffic.TRAFFIC_GEO_ENRICHMENT_STREAM_SQL,
    "processed_events_topic_export": traffic.PROCESSED_EVENTS_TOPIC_EXPORT_SQL,
    "host_hourly_hits": web.HOST_HOURLY_HITS_SQL,
    "session_bounce_rate": traffic.SESSION_BOUNCE_RATE_SQL,
    "player_team_changes": basketball.PLAYER_TEAM_CHANGES_SQL,
    "hosts_cumulated_backfill": web.HOSTS_CUMULATED_BACKFILL_SQL,
    "hosts_cumulated_step": web.HOSTS_CUMULATED_STEP_SQL,
    "hosts_cumulated_daily_roll": web.HOSTS_CUMULATED_DAILY_ROLL_SQL,
}

# Columns holding JSON text, compared parsed (spacing and key order may differ).
JSON_COLUMNS: dict[str, tuple[str, ...]] = {
    "traffic_geo_enrichment_stream": ("geodata",),
    "processed_events_topic_export": ("value",),
}

# Module defining each job, by job name.
QUERY_MODULES: dict[str, str] = {
    name: f"tidemark.plans.{module}"
    for module, names in {
        "basketball": [n for n in ORACLE_SQL if hasattr(basketball, n)],
        "matches": [n for n in ORACLE_SQL if hasattr(matches, n)],
        "actors": [n for n in ORACLE_SQL if hasattr(actors, n)],
        "web": [n for n in ORACLE_SQL if hasattr(web, n) and not hasattr(devices, n)],
        "devices": [n for n in ORACLE_SQL if hasattr(devices, n)],
        "visitors": [n for n in ORACLE_SQL if hasattr(visitors, n)],
        "traffic": [n for n in ORACLE_SQL if hasattr(traffic, n)],
    }.items()
    for name in names
}

# Jobs whose rows hold arrays of structs; their SQL serves the tests here, but
# is not offered to tools that compare flat values.
NESTED_ROWS = {"actors_cumulative_backfill", "actors_cumulative_step", "actors_yearly_roll"}

