"""Registry of the jobs that run on a directory of stored tables, indexed by subject and name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from civiscope.plans.air import advisories, compliance, levels, sensor_faults
from civiscope.plans.energy import (
    consumption,
    late_data,
    meter_history,
    reactive,
    supply,
    ward_summary,
)
from civiscope.plans.fleet import devices, lookups, resends, retention
from civiscope.plans.incidents import (
    air_emergency,
    bunching,
    bus_pairs,
    gridlock,
    latency,
    reporting,
)
from civiscope.plans.messages import (
    archive,
    capacity,
    dead_letters,
    log_health,
    redelivery,
    refusals,
)
from civiscope.plans.models import air, arrival_times, energy, traffic
from civiscope.plans.traffic import air_impact, jams, junctions
from civiscope.plans.transit import (
    boardings,
    encounters,
    fences,
    maps,
    schedule,
    shapes,
    thinning,
    tracks,
)
from civiscope.streaming import (
    clock_quarantine,
    congestion,
    consumers,
    dead_letter_feed,
    dead_letter_report,
    evidence,
    health_advisories,
    heavy_keys,
    incidents,
    ingest,
    positions,
    recovery,
    rollups,
    sampling,
    silence,
    topic_retention,
    ward_energy,
    zone_status,
)

#: Takes a SparkSession and a data directory. Jobs that write also take an ``output`` directory.
Job = Callable[..., DataFrame]

SUBJECTS: dict[str, list[Job]] = {
    "Ingest and dead letters": [
        ingest.telemetry_ingest_routing,
        ingest.bus_gps_ingest,
        ingest.air_quality_ingest,
        ingest.smart_meter_ingest,
        ingest.traffic_signal_ingest,
        clock_quarantine.clock_quarantine_stream,
        dead_letter_feed.dlq_feed_stream,
        dead_letter_report.dlq_report,
        dead_letters.dlq_device_failures,
        dead_letters.dlq_error_bursts,
        redelivery.dlq_replay,
        refusals.validation_rule_report,
    ],
    "The message log": [
        recovery.platform_recovery_replay,
        consumers.priority_consumers_stream,
        sampling.topic_sample_export,
        heavy_keys.heavy_keys_stream_approx,
        log_health.consumer_lag,
        log_health.partition_health,
        log_health.payload_schema_drift,
        capacity.topic_capacity_report,
        archive.message_decode_archive,
        archive.traffic_replay_encode,
        topic_retention.published_topic_retention,
    ],
    "Incidents": [
        incidents.incident_detection_stream,
        incidents.gridlock_stream,
        incidents.aqi_emergency_stream,
        incidents.bus_bunching_stream,
        gridlock.gridlock_replay,
        air_emergency.aqi_emergency_replay,
        latency.aqi_alert_latency,
        bunching.bus_bunching_replay,
        bus_pairs.bus_pair_observations,
        reporting.monthly_incident_report,
        reporting.route_bunching_report,
        evidence.incident_evidence_archive,
        zone_status.zone_status_stream,
    ],
    "Energy": [
        ward_energy.ward_energy_stream,
        ward_summary.ward_energy_backfill,
        late_data.late_meter_readings,
        late_data.ward_energy_reconciliation,
        late_data.ward_energy_late_merge,
        consumption.meter_daily_consumption,
        consumption.monthly_energy_report,
        consumption.ward_peak_demand,
        consumption.meter_usage_anomalies,
        reactive.reactive_energy_billing,
        meter_history.meter_hourly_resample,
        meter_history.meter_ward_history,
        supply.voltage_excursions,
        supply.ward_outages,
    ],
    "Air": [
        health_advisories.health_advisory_stream,
        silence.sensor_silence_stream,
        advisories.health_advisory_replay,
        advisories.advisory_episodes,
        advisories.population_exposure_report,
        levels.aqi_composite_index,
        levels.air_quality_trend,
        levels.sensor_aqi_smoothing,
        sensor_faults.sensor_drift,
        sensor_faults.stuck_sensor_runs,
        compliance.pm25_compliance_report,
    ],
    "Traffic": [
        congestion.congestion_sessions_stream,
        congestion.congestion_pollution_stream,
        junctions.junction_weekly_profile,
        junctions.worst_junctions,
        junctions.wait_quantiles_approx,
        jams.multi_junction_jams,
        air_impact.congestion_air_context,
        air_impact.traffic_air_correlation,
    ],
    "Buses": [
        positions.gps_enrichment_stream,
        positions.resend_dedup_stream,
        positions.bus_last_position_stream,
        schedule.route_schedule_load,
        tracks.bus_runs,
        tracks.gps_jumps,
        tracks.bus_dwells,
        tracks.route_crowding,
        boardings.boarding_hotspots,
        thinning.bus_track_thinning,
        fences.corridor_departures,
        fences.terminal_headways,
        fences.schedule_adherence,
        encounters.cross_route_proximity,
        encounters.bus_platoons,
        maps.speed_heatmap,
        maps.slow_traffic_hotspots,
        maps.network_travel_times,
        shapes.route_shape_inference,
    ],
    "All devices": [
        rollups.telemetry_rollup_stream,
        devices.device_health_scorecard,
        devices.clock_skew_audit,
        devices.active_devices_approx,
        devices.delivery_delay_approx,
        resends.resend_correction_audit,
        lookups.unmapped_reference_keys,
        retention.retention_purge,
    ],
    "Models": [
        energy.ward_load_forecast,
        energy.load_profile_clusters,
        air.zone_aqi_forecast,
        air.pm25_imputation,
        traffic.congestion_risk_model,
        arrival_times.bus_eta_model,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in SUBJECTS.values() for job in jobs}


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return job.__doc__.partition("\n")[0]
