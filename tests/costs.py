"""Measure the cost of a workload using Spark task metrics."""

import uuid


def measure_shuffle_bytes(spark, action):
    """Call ``action`` and return its result along with the shuffle bytes written by its jobs."""
    sc = spark.sparkContext
    scala_sc = sc._jsc.sc()
    job_group = f"measured-{uuid.uuid4().hex}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scala_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = filter(tracker.getStageInfo, stages)
    return result, sum(
        scala_sc.statusStore().lastStageAttempt(stage).shuffleWriteBytes()
        for stage in tracked_stages
    )
