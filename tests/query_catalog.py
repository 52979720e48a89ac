"""Each job with a DuckDB statement of its expected result, by query name."""

from geotrends.plans import (
    audit, changes, changes_sql, derived, derived_sql, history, history_sql, ingest, ingest_sql, land, land_sql, local_area_sql, quality_sql, summary_sql,
    time_view, time_view_sql, upsert,
)
from geotrends.streaming import series, streaming_sql

BATCH = {
    "region_leaderboard": (time_view.region_leaderboard_job, time_view_sql.REGION_LEADERBOARD_SQL),
    "location_frames": (time_view.location_frames_job, time_view_sql.LOCATION_FRAMES_SQL),
    "opening_frame": (time_view.opening_frame_job, time_view_sql.OPENING_FRAME_SQL),
    "location_frames_all_views": (time_view.location_frames_all_views_job,
                                  time_view_sql.LOCATION_FRAMES_ALL_VIEWS_SQL),
    "region_daily_totals": (time_view.region_daily_totals_job, time_view_sql.REGION_DAILY_TOTALS_SQL),
    "region_rank_all": (time_view.region_rank_all_job, time_view_sql.REGION_RANK_ALL_SQL),
    "region_leaderboard_all_views": (time_view.region_leaderboard_all_views_job,
                                     time_view_sql.REGION_LEADERBOARD_ALL_VIEWS_SQL),
    "viewport_membership": (time_view.viewport_membership_job, time_view_sql.VIEWPORT_MEMBERSHIP_SQL),
    "viewport_totals": (time_view.viewport_totals_job, time_view_sql.VIEWPORT_TOTALS_SQL),
    "viewport_region_leaderboard": (time_view.viewport_region_leaderboard_job,
                                    time_view_sql.VIEWPORT_REGION_LEADERBOARD_SQL),
    "global_totals_by_frame_date": (time_view.global_totals_by_frame_date_job,
                                    time_view_sql.GLOBAL_TOTALS_BY_FRAME_DATE_SQL),
    "playback_sequence": (time_view.playback_sequence_job, time_view_sql.PLAYBACK_SEQUENCE_SQL),
    "playback_frames": (time_view.playback_frames_job, time_view_sql.PLAYBACK_FRAMES_SQL),
    "export_land_features": (time_view.export_land_features_job, time_view_sql.EXPORT_LAND_FEATURES_SQL),
    "time_evolution_tab_refresh": (time_view.time_evolution_tab_refresh_job,
                                   time_view_sql.TIME_EVOLUTION_TAB_REFRESH_SQL),
    "continent_key_violations": (ingest.continent_key_violations_job, summary_sql.CONTINENT_KEY_VIOLATIONS_SQL),
    "ingest_continent_series": (ingest.ingest_continent_series_job, summary_sql.INGEST_CONTINENT_SERIES_SQL),
    "ingest_global_series": (ingest.ingest_global_series_job, summary_sql.INGEST_GLOBAL_SERIES_SQL),
    "ingest_place_reports": (ingest.ingest_place_reports_job, ingest_sql.INGEST_PLACE_REPORTS_SQL),
    "ingest_area_reports": (ingest.ingest_area_reports_job, ingest_sql.INGEST_AREA_REPORTS_SQL),
    "ingest_area_populations": (ingest.ingest_area_populations_job, ingest_sql.INGEST_AREA_POPULATIONS_SQL),
    "population_conflicts": (ingest.population_conflicts_job, ingest_sql.POPULATION_CONFLICTS_SQL),
    "quarantine_place_rows": (ingest.quarantine_place_rows_job, ingest_sql.QUARANTINE_PLACE_ROWS_SQL),
    "quarantine_area_rows": (ingest.quarantine_area_rows_job, ingest_sql.QUARANTINE_AREA_ROWS_SQL),
    "ingest_area_boundaries": (ingest.ingest_area_boundaries_job, ingest_sql.INGEST_AREA_BOUNDARIES_SQL),
    "ingest_land_polygons": (ingest.ingest_land_polygons_job, ingest_sql.INGEST_LAND_POLYGONS_SQL),
    "upsert_place_revisions": (upsert.upsert_place_revisions_job, ingest_sql.UPSERT_PLACE_REVISIONS_SQL),
    "place_report_gaps": (history.place_report_gaps_job, history_sql.PLACE_REPORT_GAPS_SQL),
    "region_totals_as_known": (history.region_totals_as_known_job, history_sql.REGION_TOTALS_AS_KNOWN_SQL),
    "build_world_series": (history.build_world_series_job, history_sql.BUILD_WORLD_SERIES_SQL),
    "unify_region_names": (derived.unify_region_names_job, derived_sql.UNIFY_REGION_NAMES_SQL),
    "build_area_weekly_figures": (derived.build_area_weekly_figures_job, derived_sql.BUILD_AREA_WEEKLY_FIGURES_SQL),
    "audit_sources": (audit.audit_sources_job, derived_sql.AUDIT_SOURCES_SQL),
    "places_on_land": (land.places_on_land_job, land_sql.PLACES_ON_LAND_SQL),
    "map_zoom_levels": (land.map_zoom_levels_job, land_sql.MAP_ZOOM_LEVELS_SQL),
    "delivery_change_log": (changes.delivery_change_log_job, changes_sql.DELIVERY_CHANGE_LOG_SQL),
    "time_view_request": (time_view.time_view_request_job, time_view_sql.TIME_VIEW_REQUEST_SQL),
}

STREAMING = {
    "stream_continent_aligned": (series.stream_continent_aligned_job, streaming_sql.STREAM_CONTINENT_ALIGNED_SQL),
    "stream_headline": (series.stream_headline_job, streaming_sql.STREAM_HEADLINE_SQL),
}
