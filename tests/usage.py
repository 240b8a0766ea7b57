"""Collect resource usage metrics for a block of code from Spark's status store."""

import uuid
from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def measured(spark):
    """Yield a namespace that is populated with Spark job metrics when the block exits.

    ``shuffled_rows`` and ``shuffled_bytes`` are shuffle write totals, and ``peak_bytes`` is the
    highest peak execution memory of any single task. ``n_stages`` counts the stages that ran,
    and ``rows_read`` is their total number of input records.
    """
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    tracked_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [
        stage
        for stage in map(status_store.lastStageAttempt, tracked_stage_ids)
        if stage.numCompleteTasks()
    ]
    metrics.n_stages = len(stages)
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    task_lists = [
        status_store.taskList(stage.stageId(), stage.attemptId(), 1000)
        for stage in stages
    ]
    metrics.peak_bytes = max(
        tasks.apply(i).taskMetrics().get().peakExecutionMemory()
        for tasks in task_lists
        for i in range(tasks.size())
    )
