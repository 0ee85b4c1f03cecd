"""Registry of all runnable jobs, keyed by name."""

from sitecat.plans import (
    catalog,
    changes,
    coordinates,
    geocoding,
    landing,
    live,
    map_views,
    neighbours,
    openings,
    predictions,
    publishing,
    refresh,
    sites,
    staffing,
)
from sitecat.streaming import arrivals, shift_feed

JOBS = {
    job.__name__: job
    for job in (
        refresh.full_refresh,
        live.check_server_access,
        live.pull_live_extracts,
        live.geocode_live,
        landing.response_outcomes,
        landing.response_schema_drift,
        landing.ingest_sites,
        landing.ingest_shifts,
        landing.ingest_offers,
        landing.localize_shift_times,
        landing.diff_site_pulls,
        landing.land_extracts,
        landing.land_reply_files,
        landing.land_extra_fields,
        landing.export_available_shifts,
        landing.export_published_offers,
        landing.retire_outdated_offers,
        catalog.flatten_question_cards,
        catalog.search_question_cards,
        catalog.export_question_catalog,
        sites.clean_sites,
        sites.clean_sites_report,
        sites.repair_site_text,
        sites.profile_site_text,
        sites.tag_site_brands,
        sites.import_hand_edited_sheet,
        sites.read_site_files,
        sites.standardize_site_files,
        coordinates.audit_coordinates,
        coordinates.coordinate_class_counts,
        coordinates.geocoding_worklist,
        coordinates.already_corrected_sites,
        coordinates.city_fallback,
        coordinates.recover_extreme_coordinates,
        coordinates.positions_from_map_links,
        coordinates.nearest_city_check,
        coordinates.validate_corrections,
        coordinates.suggest_correction_matches,
        coordinates.resolve_rename_chains,
        geocoding.combine_corrections,
        geocoding.geocode_problem_sites,
        geocoding.repair_site_positions,
        geocoding.extend_city_lookup,
        geocoding.geocode_requests,
        geocoding.parse_geocoder_responses,
        geocoding.geocode_sites,
        geocoding.geocode_displacement,
        geocoding.plan_geocoding_quota,
        geocoding.geocoder_daily_usage,
        openings.site_opening_counts,
        openings.site_shift_entries,
        openings.site_offer_entries,
        openings.filter_sites_by_openings,
        openings.visible_site_counts,
        openings.openings_by_city_and_brand,
        openings.top_sites_per_city,
        publishing.export_site_records,
        publishing.publish_site_tables,
        publishing.publish_map_page,
        publishing.publish_map_filters,
        map_views.map_extent,
        map_views.colocated_sites,
        map_views.colocated_site_members,
        map_views.sites_missing_from_map,
        map_views.map_tile_counts,
        map_views.split_specializations,
        map_views.filter_options,
        map_views.filter_sites_by_selection,
        map_views.selection_statistics,
        staffing.validate_shifts,
        staffing.relink_orphan_shifts,
        staffing.open_hours_calendar,
        staffing.peak_staff_demand,
        staffing.approx_active_sites,
        staffing.approx_busiest_sites,
        staffing.offer_pay_by_skill,
        staffing.approx_salary_quantiles,
        neighbours.nearest_open_sites,
        neighbours.nearby_site_clusters,
        neighbours.duplicate_site_groups,
        neighbours.group_sites_into_regions,
        changes.upsert_sites,
        changes.upsert_shifts,
        changes.refresh_opening_counts,
        changes.refresh_site_records,
        changes.backfill_opening_history,
        changes.site_location_history,
        changes.regeocode_changed_sites,
        predictions.predict_site_type,
        predictions.estimate_offer_salary,
        predictions.predict_shift_fill,
        predictions.forecast_daily_shifts,
        arrivals.stream_land_shifts,
        arrivals.stream_geocode_cache,
        arrivals.stream_coordinate_alerts,
        shift_feed.stream_open_shift_counts,
        shift_feed.stream_hourly_shift_changes,
        shift_feed.stream_time_to_fill,
        shift_feed.stream_site_edit_bursts,
    )
}
