"""Detect likely duplicate farm registrations by geographic proximity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.geo import AXES, great_circle_distance, to_cartesian
from furrow.operators.joins import lookup_join


def find_nearby_pairs(
    farms: DataFrame, radius_m: float = 50.0, farms_per_slice: int = 500
) -> DataFrame:
    """Return all pairs of farms within a great-circle distance of ``radius_m`` metres.

    The spatial join uses a 3D Cartesian grid to avoid discontinuities at the poles and the
    antimeridian. Each farm is indexed in one grid cell and probes every cell within the radius.
    Dense cells are salted into slices so that skewed keys are spread across tasks.
    """
    cell_size = 4 * radius_m
    points = farms.select(
        "id",
        "ext_id",
        "farmer",
        to_cartesian(F.col("latitude"), F.col("longitude")).alias("at"),
    ).filter("at IS NOT NULL")
    indexed = points.withColumns(
        {axis: F.floor(F.col("at")[axis] / cell_size) for axis in AXES}
    )
    slice_counts = indexed.groupBy(*AXES).agg(
        F.ceil(F.count("*") / farms_per_slice).alias("n_slices")
    )
    indexed = lookup_join(
        indexed, slice_counts.filter("n_slices > 1"), AXES
    ).withColumn("slice", F.expr("pmod(xxhash64(id), coalesce(n_slices, 1))"))

    probes = points
    for axis in AXES:
        low, high = (
            F.floor((F.col("at")[axis] + offset) / cell_size)
            for offset in (-radius_m, radius_m)
        )
        probes = probes.withColumn(axis, F.explode(F.sequence(low, high)))
    probes = lookup_join(probes, slice_counts.filter("n_slices > 1"), AXES).withColumn(
        "slice", F.expr("explode(sequence(0L, coalesce(n_slices, 1) - 1))")
    )
    # A small input can produce many pairs, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = int(farms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*AXES, "slice"]
    return (
        probes.repartition(n_partitions, *join_keys)
        .alias("a")
        .join(indexed.alias("b"), join_keys)
        .filter("a.id < b.id")
        .select(
            F.col("a.id").alias("id_a"),
            F.col("b.id").alias("id_b"),
            great_circle_distance(F.col("a.at"), F.col("b.at")).alias("metres"),
            F.expr("(a.ext_id = b.ext_id) IS TRUE AS same_code"),
            F.expr("(a.farmer = b.farmer) IS TRUE AS same_farmer"),
        )
        .filter(F.col("metres") <= radius_m)
    )
