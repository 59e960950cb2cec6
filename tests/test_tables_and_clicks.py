"""Streams over folders of part files, click ids without a callback and the SDK ad report."""

import json

from pyspark.sql import functions as F
from adfunnel.plans import match_reports, stream_jobs
from adfunnel.sources.tables import load
from adfunnel.streaming.match_jobs import MatchTopicJob
from adfunnel.sources.tables import stream_table


def split_table(spark, source, target, name, parts):
    load(spark, source, name).repartition(parts).write.parquet(f"{target}/{name}.parquet")


def test_streams_read_a_folder_of_part_files(spark, sf001, tmp_path):
    split_table(spark, sf001, str(tmp_path), "text_lines", 3)
    split_table(spark, sf001, str(tmp_path), "visit_log", 3)
    for job in (stream_jobs.windowed_word_count, stream_jobs.visit_report_job):
        assert sorted(map(str, job(spark, str(tmp_path)).collect())) == sorted(map(str, job(spark, sf001).collect()))


def test_relay_has_every_fact_once_and_a_stopped_job_resumes(spark, sf001, tmp_path):
    split_table(spark, sf001, str(tmp_path), "match_topic", 2)
    run, registry = f"{tmp_path}/run", load(spark, sf001, "install_registry")
    corrupt = match_reports.ingest_match_topic(spark, sf001).where("corrupt").count()
    for expected in (corrupt, 0):  # the second job finds nothing new
        job = MatchTopicJob(spark, run, registry, as_of=match_reports.AS_OF)
        job.run(stream_table(spark, str(tmp_path), "match_topic"))
        assert sum(job.corrupt_counts.values()) == expected
    assert job.daily_table.read().count() > 0
    facts = match_reports.report_facts(spark, sf001)
    broken = facts.select(F.concat_ws("", *[F.col(c).cast("string") for c in facts.columns]).alias("x")) \
        .where("x RLIKE '[\\n\\t]'").count()
    assert spark.read.text(f"{run}/relay").count() == facts.count() - broken


def test_sdk_report_has_its_ads(spark, sf001):
    rows = match_reports.sdk_ad_user_report(spark, sf001, horizon_hours=24 * 40).collect()
    assert rows and all(r.ad_uniqid for r in rows)


def test_landed_days_are_text(spark, sf001):
    assert dict(stream_jobs.land_click_log(spark, sf001).dtypes)["dt"] == "string"
    assert dict(stream_jobs.land_event_log(spark, sf001).dtypes)["date"] == "string"
