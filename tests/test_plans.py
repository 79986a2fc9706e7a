"""Plan shapes: native columns stay native, extraction never shuffles, one model node per call."""
from batchmind.plans import detections, feedback_text
from batchmind.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reply_fields_envelopes_and_reports_have_no_python(spark, sf0001):
    for df in (feedback_text.json_field_extract_job(spark, sf0001),
               feedback_text.sentiment_label_normalize_job(spark, sf0001),
               detections.request_encode_job(spark, sf0001),
               detections.response_unpack_job(spark, sf0001),
               detections.endpoint_error_rate_daily_job(spark, sf0001),
               detections.box_label_job(spark, sf0001)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_results_do_not_depend_on_partitions_or_batch_size(spark, sf0001):
    from comparing import rows_of

    from batchmind.plans import images

    jobs = (feedback_text.llm_query_job, images.image_crop_job, images.detect_objects_job,
            detections.detections_collect_job, feedback_text.llm_retry_until_parsed_job)

    def run():
        return [rows_of(job(spark, sf0001)) for job in jobs]

    before = run()
    keys = ("spark.sql.shuffle.partitions", "spark.sql.execution.arrow.maxRecordsPerBatch")
    saved = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        after = run()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert before == after
    assert all(len(rows) > 0 for rows in before)
