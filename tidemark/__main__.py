"""Command-line runner: list the jobs, or run one over a data folder.

    python -m tidemark list
    python -m tidemark run JOB DATA_DIR [--show N] [--output PATH]

``--output`` writes the job's result as Parquet (replacing PATH); otherwise
the first rows are shown.  Jobs that keep state write it under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from tidemark.plans import actors, basketball, devices, matches, traffic, visitors, web

JOBS = {
    "actors_cumulative_backfill": actors.actors_cumulative_backfill,
    "actors_cumulative_step": actors.actors_cumulative_step,
    "actors_yearly_roll": actors.actors_yearly_roll,
    "actors_history_scd_backfill": actors.actors_history_scd_backfill,
    "actors_history_scd_step": actors.actors_history_scd_step,
    "actors_history_scd_roll": actors.actors_history_scd_roll,
    "actor_state_changes": actors.actor_state_changes,
    "actor_quality_class_counts": actors.actor_quality_class_counts,
    "actor_films_validation": actors.actor_films_validation,
    "ips_to_resolve": traffic.ips_to_resolve,
    "ip_geolocation_resolve": traffic.ip_geolocation_resolve,
    "session_duration_percentiles_approx": traffic.session_duration_percentiles_approx,
    "host_daily_unique_ips_approx": traffic.host_daily_unique_ips_approx,
    "country_host_sessions": traffic.country_host_sessions,
    "team_season_standings": basketball.team_season_standings,
    "player_season_totals": basketball.player_season_totals,
    "team_home_away_record": basketball.team_home_away_record,
    "players_activity_scd": basketball.players_activity_scd,
    "user_weekly_retention": web.user_weekly_retention,
    "fct_game_details_load": basketball.fct_game_details_load,
    "game_details_validation": basketball.game_details_validation,
    "player_seasons_cumulated": basketball.player_seasons_cumulated,
    "player_state_changes": basketball.player_state_changes,
    "game_stats_grouping_sets": basketball.game_stats_grouping_sets,
    "most_points_player_team": basketball.most_points_player_team,
    "most_points_player_season": basketball.most_points_player_season,
    "most_wins_team": basketball.most_wins_team,
    "team_best_90_game_stretch": basketball.team_best_90_game_stretch,
    "longest_scoring_streak": basketball.longest_scoring_streak,
    "match_tables_ingest": matches.match_tables_ingest,
    "match_star_join_build": matches.match_star_join_build,
    "top_player_avg_kills": matches.top_player_avg_kills,
    "most_played_playlist": matches.most_played_playlist,
    "most_played_map": matches.most_played_map,
    "top_map_for_killing_spree": matches.top_map_for_killing_spree,
    "player_kill_death_ratio": matches.player_kill_death_ratio,
    "map_medal_classification_counts": matches.map_medal_classification_counts,
    "medal_top_players": matches.medal_top_players,
    "match_tables_validation": matches.match_tables_validation,
    "traffic_parse": traffic.traffic_parse,
    "traffic_geo_enrichment_stream": traffic.traffic_geo_enrichment_stream,
    "traffic_health_stream": traffic.traffic_health_stream,
    "session_page_flow": traffic.session_page_flow,
    "actor_separation": actors.actor_separation,
    "anonymous_hits_identity": visitors.anonymous_hits_identity,
    "goal_conversion_sources": visitors.goal_conversion_sources,
    "match_csv_ingest": matches.match_csv_ingest,
    "medal_win_rates": matches.medal_win_rates,
    "film_cast_at_release": actors.film_cast_at_release,
    "player_relationship_edges": basketball.player_relationship_edges,
    "page_goal_conversion": web.page_goal_conversion,
    "processed_events_topic_export": traffic.processed_events_topic_export,
    "traffic_sessions_stream": traffic.traffic_sessions_stream,
    "host_session_metrics_stream": traffic.host_session_metrics_stream,
    "host_pattern_session_average": traffic.host_pattern_session_average,
    "compare_hosts_sessions": traffic.compare_hosts_sessions,
    "traffic_late_events_report": traffic.traffic_late_events_report,
    "host_activity_reduced_backfill": web.host_activity_reduced_backfill,
    "host_monthly_totals": web.host_monthly_totals,
    "user_daily_state_changes": web.user_daily_state_changes,
    "host_browser_grouping_sets": web.host_browser_grouping_sets,
    "host_daily_unique_visitors_approx": web.host_daily_unique_visitors_approx,
    "host_best_7_day_hits": web.host_best_7_day_hits,
    "user_longest_active_streak": web.user_longest_active_streak,
    "host_top_referrers": web.host_top_referrers,
    "device_browser_daily_active": devices.device_browser_daily_active,
    "web_events_validation": web.web_events_validation,
    "web_events_dedupe": web.web_events_dedupe,
    "user_devices_cumulated_backfill": devices.user_devices_cumulated_backfill,
    "user_devices_cumulated_step": devices.user_devices_cumulated_step,
    "user_devices_daily_roll": devices.user_devices_daily_roll,
    "device_datelist_int": devices.device_datelist_int,
    "device_activity_windows": devices.device_activity_windows,
    "hosts_cumulated_backfill": web.hosts_cumulated_backfill,
    "hosts_cumulated_step": web.hosts_cumulated_step,
    "hosts_cumulated_daily_roll": web.hosts_cumulated_daily_roll,
    "host_activity_reduced_step": web.host_activity_reduced_step,
    "host_hourly_hits": web.host_hourly_hits,
    "session_bounce_rate": traffic.session_bounce_rate,
    "player_team_changes": basketball.player_team_changes,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    from tidemark.session import build_session

    spark = build_session()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
