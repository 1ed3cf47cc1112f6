"""Capture Spark stage metrics to measure the cost of a block of code."""

import uuid
from contextlib import contextmanager


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with the stages run inside the `with` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = (
        n for n in {n for job in jobs for n in job.stageIds} if tracker.getStageInfo(n)
    )
    stages.extend(map(status_store.lastStageAttempt, stage_ids))
