"""Cluster instruments by bias and variability with k-means.

MLlib's k-means initialisation depends on partitioning and may leave a cluster empty. Calibration plans need
deterministic, non-empty clusters, so Lloyd's algorithm is implemented here with aggregations.
Only the cluster centres are collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylens.functions.moments import stable_sd
from assaylens.functions.numeric import FLOAT_TOLERANCE, snap_to_zero
from assaylens.operators.laboratory import filter_instrument_scores
from assaylens.scale.workspace import materialize

Point = tuple[float, float]

# Clustering has converged once no reassignment would reduce an instrument's distance by more than this.
_CONVERGENCE_TOLERANCE = 1e-4


def cluster_instruments(standardised: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Return each instrument's mean and SD of in-spec z-scores, its ``cluster`` and the cluster centre.

    Clusters are numbered from 1 by ascending bias. Fewer are returned only if there are too few distinct points.
    """
    profiles = materialize(
        filter_instrument_scores(standardised)
        .groupBy("instrument_id")
        .agg(
            F.count("*").alias("result_count"),
            snap_to_zero(F.avg("z")).alias("mean_z"),
            snap_to_zero(stable_sd(F.col("z"))).alias("sd_z"),
        )
        .where(F.col("result_count") > 1)
    )
    seeds = _add_farthest_centres(profiles, [], num_clusters)
    centres = _cluster_means(profiles, seeds)
    while (
        len(centres) < len(seeds)
        or _max_reassignment_gain(profiles, seeds, centres) > _CONVERGENCE_TOLERANCE
    ):
        seeds = _add_farthest_centres(profiles, centres, len(seeds))
        centres = _cluster_means(profiles, seeds)

    cluster_index = _nearest_centre(seeds)
    cluster_ids = [sorted(centres).index(centre) + 1 for centre in centres]
    return profiles.withColumns(
        {
            "cluster": F.lit(cluster_ids).cast("array<int>")[cluster_index],
            "centre_mean_z": snap_to_zero(
                F.lit([bias for bias, _ in centres]).cast("array<double>")[
                    cluster_index
                ]
            ),
            "centre_sd_z": snap_to_zero(
                F.lit([sd for _, sd in centres]).cast("array<double>")[cluster_index]
            ),
        }
    )


def _distances(centres: list[Point]) -> Column:
    distances = [
        F.hypot(F.col("mean_z") - bias, F.col("sd_z") - sd) for bias, sd in centres
    ]
    return F.array(*distances).cast("array<double>")


def _nearest_centre(centres: list[Point]) -> Column:
    """Return the index of the centre nearest to each instrument."""
    distances = _distances(centres)
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def _add_farthest_centres(
    profiles: DataFrame, centres: list[Point], num_clusters: int
) -> list[Point]:
    """Add centres by farthest-first traversal until there are ``num_clusters`` or no distinct points remain."""
    centres = list(centres)
    while len(centres) < num_clusters:
        distance = F.coalesce(F.array_min(_distances(centres)), F.lit(1.0))
        farthest = (
            profiles.where(distance > FLOAT_TOLERANCE)
            .agg(F.max(F.struct(distance, "mean_z", "sd_z")))
            .first()[0]
        )
        if farthest is None:
            break
        centres.append((farthest.mean_z, farthest.sd_z))
    return centres


def _cluster_means(profiles: DataFrame, seeds: list[Point]) -> list[Point]:
    """Assign instruments to their nearest seed and return the centres of the non-empty clusters, in seed order."""
    means = profiles.groupBy(_nearest_centre(seeds)).agg(F.avg("mean_z"), F.avg("sd_z"))
    return [(bias, sd) for _, bias, sd in sorted(means.take(len(seeds)))]


def _max_reassignment_gain(
    profiles: DataFrame, seeds: list[Point], centres: list[Point]
) -> float:
    distances = _distances(centres)
    return (
        profiles.agg(
            F.max(distances[_nearest_centre(seeds)] - F.array_min(distances))
        ).first()[0]
        or 0.0
    )
