"""Registry of the analyses, reports and stored tables that the CLI looks up by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mastlake.audits import customers, deliveries
from mastlake.audits import volumes as volume_audits
from mastlake.models import forecast, fraud, outlook, segments
from mastlake.plans import (
    enrichment,
    kpi,
    kpi_history,
    kpi_steps,
    lookups,
    party,
    usage,
)
from mastlake.reports import (
    adoption,
    dashboard,
    estimates,
    network,
    revenue,
    rollout,
    service,
    volumes,
)
from mastlake.sources import landing
from mastlake.sources.warehouse import Warehouse
from mastlake.streaming import activation, payments, sessions
from mastlake.streaming import party as party_streams
from mastlake.streaming import volumes as volume_streams

# Each analysis takes a SparkSession and a dataset directory, and writes only to scratch storage.
ANALYSES: dict[str, Callable[..., DataFrame]] = {
    analysis.__name__: analysis
    for analysis in (
        kpi.kpi_daily_subscriber,
        kpi_history.kpi_backfill_by_day,
        kpi_history.kpi_rerun_upsert,
        kpi_history.kpi_late_restatement,
        kpi_history.kpi_weekly_subscriber,
        kpi_steps.offer_lookup,
        kpi_steps.cell_lookup,
        kpi_steps.distinct_5g_subscribers,
        kpi_steps.location_counts,
        kpi_steps.feed_totals,
        kpi_steps.slot_totals_by_line_type,
        kpi_steps.feed_reconciliation,
        enrichment.enrich_session_usage,
        enrichment.enrich_slot_usage,
        usage.usage_records,
        usage.slot_intervals,
        usage.charging_sessions,
        lookups.current_offers,
        lookups.current_cells,
        lookups.usage_as_of_lookups,
        party.party_history,
        party_streams.party_sync,
        party_streams.party_change_stream,
        party_streams.party_rejected_messages,
        party_streams.stream_party_counts,
        volume_streams.stream_kpi_volumes,
        volume_streams.stream_region_traffic,
        sessions.stream_usage_dedup,
        sessions.stream_first_5g_use,
        sessions.stream_activity_spells,
        activation.stream_subscription_activation,
        dashboard.regional_5g_volume,
        dashboard.top_wilayas_by_subscribers,
        dashboard.top_wilayas_by_parties,
        dashboard.kpi_by_party_segment,
        revenue.revenue_by_5g_use,
        volumes.kpi_geo_rollup,
        volumes.tariff_volume_cube,
        volumes.traffic_map_grid,
        volumes.top_subscribers_per_wilaya,
        volumes.volume_concentration,
        volumes.subscriber_panel,
        adoption.adoption_by_day,
        adoption.adoption_cohorts,
        adoption.adoption_uplift,
        adoption.rolling_active_subscribers,
        adoption.offer_migrations,
        adoption.device_model_readiness,
        rollout.wilaya_5g_coverage,
        rollout.site_launch_impact,
        rollout.upgrade_candidate_sites,
        rollout.distance_to_5g,
        rollout.coverage_islands,
        rollout.site_upgrade_plan,
        network.cell_hourly_load,
        network.cell_peak_concurrency,
        network.cell_transitions,
        network.cell_importance,
        network.commuter_flows,
        service.cell_drop_rates,
        service.site_5g_fallback,
        service.roaming_usage,
        estimates.approx_distinct_subscribers,
        estimates.approx_volume_percentiles,
        estimates.approx_heavy_hitters,
        deliveries.source_file_audit,
        deliveries.staging_column_profile,
        deliveries.feed_arrival_lag,
        deliveries.session_sequence_gaps,
        deliveries.traffic_anomalies,
        volume_audits.volume_ledger,
        volume_audits.lookup_key_audit,
        volume_audits.volume_text_audit,
        volume_audits.unrated_volume,
        customers.party_wilaya_repair,
        customers.party_duplicate_candidates,
        customers.identity_clusters,
        outlook.adoption_propensity,
        outlook.churn_risk,
        segments.usage_segments,
        segments.party_segment_imputation,
        forecast.wilaya_traffic_forecast,
        fraud.fraud_suspect_scores,
    )
}


def _make_kpi_report(
    report: Callable[[DataFrame], DataFrame],
) -> Callable[[Warehouse, str | None], DataFrame]:
    return lambda warehouse, day: report(
        warehouse.read(kpi.KPI_TABLE).filter(col("date") == day)
    )


# Each report takes a warehouse and a KPI date, and reads only from stored tables.
REPORTS: dict[str, Callable[[Warehouse, str | None], DataFrame]] = {
    "regional_5g_volume": dashboard.volume_by_region,
    "top_wilayas_by_subscribers": dashboard.provinces_by_subscribers,
    "top_wilayas_by_parties": lambda warehouse, _: dashboard.provinces_by_parties(
        warehouse
    ),
    "kpi_geo_rollup": _make_kpi_report(volumes.geo_rollup),
    "traffic_map_grid": _make_kpi_report(volumes.map_grid),
    "top_subscribers_per_wilaya": _make_kpi_report(volumes.heaviest_subscribers),
    "volume_concentration": _make_kpi_report(volumes.concentration_bands),
    "subscriber_panel": _make_kpi_report(volumes.draw_panel),
}

TABLES: dict[str, Callable[[Warehouse], object]] = {
    kpi.KPI_TABLE: kpi.kpi_table,
    landing.LANDING_LOG: landing.landing_log,
    volume_audits.QUARANTINE: volume_audits.quarantine_table,
    estimates.DAILY_SUMMARIES: estimates.summaries_table,
    party.PARTY_TABLE: party.party_table,
    party.PARTY_HISTORY: party.history_table,
    party.PARTY_PUBLICATION: party.publication_table,
    party_streams.PARTY_REJECTS: party_streams.rejects_table,
    party_streams.PARTY_COUNTS: party_streams.party_counts_table,
    payments.PAYMENT_LOG: payments.payment_log,
    payments.PAYMENT_REJECTS: payments.payment_rejects,
    volume_streams.KPI_VOLUMES_TABLE: volume_streams.volumes_table,
    volume_streams.REGION_TRAFFIC_TABLE: volume_streams.traffic_table,
    sessions.DISTINCT_SESSIONS: sessions.distinct_sessions_table,
    sessions.SUBSCRIBERS_5G: sessions.register_table,
    sessions.ACTIVITY_SPELLS: sessions.spells_table,
    activation.ACTIVATIONS: activation.activations_table,
}


def register_stored_tables(warehouse: Warehouse) -> None:
    """Register tables written by earlier jobs in a session without a persistent catalog.

    Existing catalog entries are skipped because the job that writes them manages them.
    """
    directories = warehouse.root.names(folders_only=True)
    for name, table_factory in TABLES.items():
        is_stored = any(
            directory in directories
            for directory in (name, f"{name}_layers", f"{name}_state")
        )
        if is_stored and not warehouse.has(name):
            table_factory(warehouse)
