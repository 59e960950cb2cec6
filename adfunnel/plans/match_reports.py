"""Jobs from the match topic to facts and ad reports.

Parameters default to the reporting day of the bundled tables (as_of
2025-03-31 00:00:00); pass ``as_of=None`` to report against the current time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators import facts as fx
from adfunnel.operators import reports as rp
from adfunnel.operators.registry import INSTALL_EVENT, KEY, apply_changelog, current_state, fold_changelog, latest_changes
from adfunnel.sinks.keyed import KeyedTable
from adfunnel.sinks.registry_store import ActivationRegistry, device_bucket, install_rows
from adfunnel.sources.messages import ingest_json
from adfunnel.sources.tables import load
from adfunnel.workspace import new_run_dir

AS_OF = "2025-03-31 00:00:00"
#: Folders of the kept changelog state.
STATE_BUCKETS = 16


def match_messages(spark: SparkSession, tables_dir: str, *, one_copy_per_offset: bool = False) -> DataFrame:
    messages = load(spark, tables_dir, "match_topic")
    if one_copy_per_offset:
        messages = messages.dropDuplicates(["kafka_partition", "kafka_offset"])
    return messages


def usable(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return fx.usable_matches(ingest_json(match_messages(spark, tables_dir, **kw)))


def known_registry(spark: SparkSession, tables_dir: str, run_dir: str, *, from_changelog: bool = False,
                   registry_dir: str | None = None) -> ActivationRegistry:
    """The activation registry, with the folder for devices that this run stores.

    The registry's own table is read in place and in full.  A kept ``registry_dir`` starts as a copy of it that is dealt into
    buckets, and later runs read the buckets of their own devices only.
    """
    known = apply_changelog(load(spark, tables_dir, "registry_changes")) if from_changelog \
        else load(spark, tables_dir, "install_registry")
    if registry_dir is None:
        return ActivationRegistry(spark, f"{run_dir}/registry", known)
    registry = ActivationRegistry(spark, registry_dir)
    registry.seed(known)
    return registry


def facts_of(spark: SparkSession, matches: DataFrame, registry: ActivationRegistry, run_dir: str,
             since: dt.date | None = None) -> DataFrame:
    """Report facts of usable matches, or of those from the day ``since`` on; new devices are stored in ``registry``.

    Messages are parsed once, into narrow facts of which reports read the columns they need.  Of older messages only
    installs are of interest, for the first activations, so the payloads of all others are never parsed.
    """
    if since is not None:
        matches = matches.where((F.col("last_active_time") >= F.lit(since)) | (F.col("last_active_event") == INSTALL_EVENT))
    parsed = fx.record_facts(matches)
    parsed.write.parquet(f"{run_dir}/facts")
    facts = spark.read.schema(parsed.schema).parquet(f"{run_dir}/facts")
    return fx.with_first_activation(facts, registry.resolve(install_rows(facts), run_dir))


def report_facts(spark: SparkSession, tables_dir: str, *, one_copy_per_offset: bool = False,
                 since: dt.date | None = None) -> DataFrame:
    """Report facts of the topic; with ``since``, all from that day on and older installs."""
    run = new_run_dir(spark, "report_facts")
    matches = usable(spark, tables_dir, one_copy_per_offset=one_copy_per_offset)
    return facts_of(spark, matches, known_registry(spark, tables_dir, run), run, since)


def ingest_match_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_json(match_messages(spark, tables_dir))


def valid_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.valid_matches(ingest_match_topic(spark, tables_dir))


def quarantine_match_messages(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rejected copies with their reason, written to the table ``quarantine`` of the run; ``counts`` has their number by reason."""
    run = run_dir or new_run_dir(spark, "quarantine")
    fx.quarantine_match_messages(match_messages(spark, tables_dir)).write.partitionBy("reason").parquet(f"{run}/quarantine")
    columns = "kafka_partition long, kafka_offset long, value string, reason string"
    rejected = spark.read.schema(columns).parquet(f"{run}/quarantine")
    rejected.groupBy("reason").count().write.parquet(f"{run}/counts")
    return rejected


def first_activation(spark: SparkSession, tables_dir: str, *, from_changelog: bool = False,
                     registry_dir: str | None = None) -> DataFrame:
    """First activations of the devices that have installs; new devices are stored in the registry."""
    run = new_run_dir(spark, "first_activation")
    registry = known_registry(spark, tables_dir, run, from_changelog=from_changelog, registry_dir=registry_dir)
    return registry.resolve(install_rows(usable(spark, tables_dir)), run)


def first_activation_from_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_activation(spark, tables_dir, from_changelog=True)


def recent_acquisitions(spark: SparkSession, tables_dir: str, as_of=AS_OF, horizon_hours: float = 120):
    facts = report_facts(spark, tables_dir, since=fx.horizon_start(as_of, horizon_hours))
    return fx.recent_acquisitions(facts, as_of, horizon_hours)


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.drop_null_keys(report_facts(spark, tables_dir))


def daily_overview(spark: SparkSession, tables_dir: str, as_of=AS_OF, horizon_hours: float = 120) -> DataFrame:
    facts = report_facts(spark, tables_dir, since=fx.horizon_start(as_of, horizon_hours))
    return rp.daily_overview(facts, as_of, horizon_hours)


def daily_overview_deduped(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                           horizon_hours: float = 120) -> DataFrame:
    """The daily overview over one copy per (partition, offset) of the topic."""
    facts = report_facts(spark, tables_dir, one_copy_per_offset=True, since=fx.horizon_start(as_of, horizon_hours))
    return rp.daily_overview(facts, as_of, horizon_hours)


def hourly_overview(spark: SparkSession, tables_dir: str, as_of=AS_OF, horizon_hours: float = 72) -> DataFrame:
    facts = report_facts(spark, tables_dir, since=fx.horizon_start(as_of, horizon_hours))
    return rp.hourly_overview(facts, as_of, horizon_hours)


def cohort_24h(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return rp.cohort_24h(report_facts(spark, tables_dir), as_of)


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.page_views(load(spark, tables_dir, "visit_log"))


def unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.unique_visitors(load(spark, tables_dir, "visit_log"))


def apply_registry_changelog(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The registry's current state after the changes of this run and of earlier ones with the same ``state_dir``.

    The kept state has the latest change of each key, delete markers included, and a run merges its changes into the buckets
    of their keys.  The highest ``seq`` counts, so parts of the changelog may come in any order and more than once.
    """
    latest = fold_changelog(load(spark, tables_dir, "registry_changes"))
    state = KeyedTable(spark, state_dir or f"{new_run_dir(spark, 'changelog')}/state", KEY, latest.schema, device_bucket(STATE_BUCKETS),
                       required=[])
    state.merge(latest, lambda old, new: latest_changes(old.unionByName(new)))
    return current_state(state.read())


def sdk_ad_user_report(spark: SparkSession, tables_dir: str, as_of=AS_OF, horizon_hours: float = 120) -> DataFrame:
    """The daily overview built from SDK events that carry ad parameters instead of the match topic."""
    from adfunnel.operators.shaping import extract_ad_users
    from adfunnel.sources.messages import ingest_raw

    users = extract_ad_users(ingest_raw(load(spark, tables_dir, "sdk_event_log")))
    records = users.select(
        "kafka_partition", "kafka_offset", "game_code", "distinct_id", "account_id", "account_infos", "ad_type",
        F.lit("1").alias("ad_plat"), F.lit(None).cast("string").alias("ad_time"),
        F.to_json(F.struct("creative_id", "ad_id", "campaign_id")).alias("ad_properties"),
        "last_active_time", "last_active_event", F.lit(None).cast("string").alias("device_properties"),
        "last_event_properties", "state_properties", F.lit(None).cast("bigint").alias("monitor_id"),
        F.lit(None).cast("string").alias("package_id"))
    run = new_run_dir(spark, "sdk_ad_user_report")
    facts = facts_of(spark, fx.usable_matches(records), known_registry(spark, tables_dir, run), run,
                     fx.horizon_start(as_of, horizon_hours))
    return rp.daily_overview(facts, as_of, horizon_hours)


def ingest_raw_sdk_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    from adfunnel.sources.messages import ingest_raw
    return ingest_raw(load(spark, tables_dir, "sdk_event_log"))
