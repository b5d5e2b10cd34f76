"""Connected components of small graphs: right labels, and no shuffles in their rounds."""

from __future__ import annotations

from starmart.operators.graphs import components


def test_rounds_on_a_small_graph_stay_in_one_task(spark):
    links = spark.range(0, 4000, 1, 4).selectExpr("id AS a", "id + 1 AS b").where("a % 20 != 19")
    links = links.join(links.select("a").distinct(), "a")  # Spark expects far more rows of a join than it has
    seen = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in seen.items():  # each shuffle shows as a stage of several tasks
        spark.conf.set(name, value)
    spark.sparkContext.setJobGroup("components", "components")
    try:
        labels = {r.node: r.label for r in components(links).collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name in seen:
            spark.conf.unset(name)
    assert labels == {n: n - n % 20 for n in range(4000)}

    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("components") for s in tracker.getJobInfo(job).stageIds}
    done = [info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)) and info.numCompletedTasks]
    # The links, their number and the labels are worked on in many tasks, the rounds are not.
    assert sum(n > 1 for n in done) <= 12, done
