"""Cluster subjects by their weight trajectory in the first weeks, such as steady loss, plateau or rebound."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    datediff,
    floor,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from scaletrend.functions.numbers import sorted_median
from scaletrend.operators.daily import drop_missing_weight
from scaletrend.sources.scratch import materialize


def build_trajectories(
    subjects: DataFrame, daily: DataFrame, num_blocks: int = 6, block_days: int = 14
) -> DataFrame:
    """Compute ``changes``, the percent change in weight from the first block of days to each later block.

    Blocks are counted from the start date, and only subjects with a weight in every block are included. Each block
    uses its median weight, so that a single outlier does not distort the trajectory.
    """
    block_index = floor(datediff("date", "start_date") / block_days)
    block_weights = [
        sort_array(collect_list(when(block_index == n, col("weight"))))
        for n in range(num_blocks)
    ]
    medians = col("medians")
    return (
        drop_missing_weight(daily)
        .join(subjects, "subject_id")
        .filter(block_index.between(0, num_blocks - 1))
        .groupBy("subject_id")
        .agg(
            array_compact(transform(array(*block_weights), sorted_median)).alias(
                "medians"
            )
        )
        .filter((size(medians) == num_blocks) & (get(medians, 0) > 0))
        .select(
            "subject_id",
            array(
                *(100 * (medians[n] / medians[0] - 1) for n in range(1, num_blocks))
            ).alias("changes"),
        )
    )


def cluster_trajectories(
    trajectories: DataFrame, num_clusters: int = 4, restarts: int = 2
) -> DataFrame:
    """Add ``cluster_id`` using k-means, selecting the seeded run with the lowest training cost."""
    training_data = materialize(trajectories).withColumn(
        "features", array_to_vector(col("changes"))
    )
    if training_data.isEmpty():
        return training_data.select("subject_id", "changes", lit(0).alias("cluster_id"))
    # The default solver fails if there are fewer distinct trajectories than clusters.
    models = [
        KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=100,
            solver="row",
            predictionCol="cluster_id",
        ).fit(training_data)
        for seed in range(restarts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_data).select(
        "subject_id", "changes", "cluster_id"
    )
