"""Reports on core network probe data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.functions.parsing import read_text
from celltide.plans.history import slot_index
from celltide.schemas import COLLECTION_TIMESTAMP, TIMESTAMP


def summarize_daily_node_health(probes: DataFrame) -> DataFrame:
    """Aggregate load, packet loss and latency by node and date; invalid timestamps get a null date."""
    parsed_probes = probes.withColumn(
        COLLECTION_TIMESTAMP, read_text(F.col(COLLECTION_TIMESTAMP), TIMESTAMP)
    )
    p95_latency = F.expr(
        "percentile_disc(0.95) WITHIN GROUP (ORDER BY average_latency_ms)"
    )
    return parsed_probes.groupBy(
        "node_id", F.col(COLLECTION_TIMESTAMP).cast("date").alias("probe_date")
    ).agg(
        F.min("node_type").alias("node_type"),
        F.min("region").alias("region"),
        F.count("*").alias("probes"),
        # A day has only 96 slots, so collect_set stays small and avoids a second shuffle.
        F.size(F.collect_set(slot_index())).cast("long").alias("reported_slots"),
        F.avg("s1u_throughput_gbps").alias("mean_throughput_gbps"),
        F.max("s1u_throughput_gbps").alias("peak_throughput_gbps"),
        F.avg("pgw_upf_cpu_utilization_pct").alias("mean_cpu_pct"),
        F.max("pgw_upf_cpu_utilization_pct").alias("peak_cpu_pct"),
        F.max("active_bearers").alias("peak_bearers"),
        F.max("pgw_upf_session_count").alias("peak_sessions"),
        F.max("gtp_tunnel_count").alias("peak_tunnels"),
        F.avg("dl_packet_drop_rate").alias("mean_dl_drop_rate"),
        F.max("dl_packet_drop_rate").alias("peak_dl_drop_rate"),
        F.avg("ul_packet_drop_rate").alias("mean_ul_drop_rate"),
        F.max("ul_packet_drop_rate").alias("peak_ul_drop_rate"),
        F.avg("average_latency_ms").alias("mean_latency_ms"),
        p95_latency.alias("p95_latency_ms"),
    )
