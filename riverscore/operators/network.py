"""The network of sites: neighbours of each site, and a small core that covers the record."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverscore import settings
from riverscore.sources.workspace import shared_dir

# Sides of the grid's squares are powers of two, from one metre to more than the Earth's size.
TOP = 26

CHOSEN = "region string, pick int, site string, site_name string, n_new long, cells array<int>"


def _square(level: Column, metres: str) -> Column:
    return F.floor(F.col(metres) / F.pow(F.lit(2.0), level)).cast("long")


def near_pairs(sites: DataFrame, neighbours: int = 5) -> DataFrame:
    """Each site with all others that could be among its ``neighbours`` closest, and some more.

    The map is covered with squares of all sizes.  The smallest square that holds
    enough other sites bounds how far the neighbours can be: no further than its
    diagonal.  Only the squares of twice that size around the site are searched, and
    pairs beyond the bound are dropped at once.  Dense and empty regions thus cost
    about the same, and no site meets all others.  Of many sites at one place only
    the first by name can be anyone's neighbours.
    """
    known = sites.where("easting != 0 AND northing != 0").select("site", "easting", "northing")
    at_place = Window.partitionBy("easting", "northing").orderBy("site")
    candidates = known.withColumn("_n", F.row_number().over(at_place)).where(F.col("_n") <= neighbours + 1).drop("_n")
    levels = F.explode(F.sequence(F.lit(0), F.lit(TOP))).alias("level")

    def placed(rows: DataFrame) -> DataFrame:
        squares = {c: _square(F.col("level"), m) for c, m in (("x", "easting"), ("y", "northing"))}
        return rows.select("*", levels).withColumns(squares)

    def whole_metres(distance: Column) -> Column:
        return F.floor(distance + 0.5).cast("long")

    filled = placed(candidates)
    enough = filled.groupBy("level", "x", "y").agg(F.count("*").alias("_n")).where(F.col("_n") > neighbours)
    smallest = placed(known).join(enough, ["level", "x", "y"], "left_semi").groupBy("site").agg(F.min("level").alias("level"))
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    # Sites without such a square are few, or far from all others: the largest squares around them hold everything.
    searched = (
        known.join(smallest, "site", "left")
        .withColumn("reach", whole_metres(F.sqrt(F.lit(2.0)) * F.pow(F.lit(2.0), F.col("level"))))
        .withColumn("level", F.least(F.coalesce(F.col("level"), F.lit(TOP)) + 1, F.lit(TOP)))
        .select("*", F.inline(around))
        .select("site", "easting", "northing", "reach", "level", (_square(F.col("level"), "easting") + F.col("i")).alias("x"), (_square(F.col("level"), "northing") + F.col("j")).alias("y"))
    )
    other = filled.select(F.col("site").alias("neighbour"), F.col("easting").alias("_e"), F.col("northing").alias("_n"), "level", "x", "y")
    distance = F.sqrt(F.pow(F.col("easting") - F.col("_e"), 2) + F.pow(F.col("northing") - F.col("_n"), 2))
    return (
        searched.join(other, ["level", "x", "y"])
        .where("site != neighbour")
        .select("site", "neighbour", whole_metres(distance).alias("distance_m"), "reach")
        .where("reach IS NULL OR distance_m <= reach")
        .drop("reach")
    )


def nearest_sites(sites: DataFrame, neighbours: int = 5) -> DataFrame:
    """The closest other sites of each site on a flat grid, chosen among :func:`near_pairs`."""
    nearest_first = Window.partitionBy("site").orderBy("distance_m", "neighbour")
    return (
        near_pairs(sites, neighbours)
        .withColumn("neighbour_rank", F.row_number().over(nearest_first))
        .where(F.col("neighbour_rank") <= neighbours)
        .select("site", "neighbour_rank", "neighbour", "distance_m")
    )


def _choose(pool: pd.DataFrame, most: int) -> pd.DataFrame:
    """Choose sites of one region while no site outside the pool could come first.

    The pool is in order of what its sites cover; if it has more than ``most`` rows, there are
    others, and none of them covers more than the last row did at first.
    """
    rows = pool.sort_values("rank")
    left = {site: (name, set(cells)) for site, name, cells in zip(rows["site"], rows["site_name"], rows["cells"])}
    last = rows.iloc[-1]
    bound = (-len(last["cells"]), last["site"].encode()) if len(rows) > most else None
    chosen = []
    while left:
        order, site = min(((-len(cells), site.encode()), site) for site, (_, cells) in left.items())
        if not order[0] or (bound and order > bound):
            break
        name, new = left.pop(site)
        chosen.append((rows["region"].iloc[0], len(chosen) + 1, site, name, len(new), sorted(new)))
        for _, cells in left.values():
            cells -= new
    return pd.DataFrame(chosen, columns=["region", "pick", "site", "site_name", "n_new", "cells"])


def core_sites(
    long: DataFrame, pool: int = 1000, parameters: Sequence[str] = settings.PARAMETER_ORDER
) -> DataFrame:
    """Choose sites per region, each the one that adds most, until they cover the region's record.

    The record is every parameter and calendar month with a value; ties go to the first
    site in byte order.  A site's record is a short list, since there are only so many months.
    Each pass takes the ``pool`` best sites of a region and chooses among them as long as no
    other site could be better, so the result is that of choosing among all.
    """
    spark = long.sparkSession
    shared_dir(spark)
    months = (F.year("time") * 12 + F.month("time")).cast("int")
    cell = months * len(parameters) + F.array_position(F.array(*map(F.lit, parameters)), F.col("parameter")).cast("int")
    covered = (
        long.where(F.col("value").isNotNull())
        .groupBy("region", "site", "site_name")
        .agg(F.collect_set(cell).alias("cells"))
        .checkpoint()
    )
    best_first = Window.partitionBy("region").orderBy(F.desc(F.size("cells")), "site")
    found: list[tuple] = []
    done: dict[str, set[int]] = {}
    left = covered
    while True:
        ranked = left.where(F.size("cells") > 0).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= pool + 1)
        # At most one row per parameter and month of a region.
        picks = ranked.groupBy("region").applyInPandas(lambda rows: _choose(rows, pool), CHOSEN).orderBy("region", "pick").collect()
        if not picks:
            break
        for row in picks:
            done.setdefault(row["region"], set()).update(row["cells"])
            found.append((row["region"], row["site"], row["site_name"], row["n_new"]))
        seen = spark.createDataFrame([(region, sorted(cells)) for region, cells in done.items()], "_region string, _seen array<int>")
        left = covered.join(seen, F.col("region").eqNullSafe(F.col("_region")), "left").withColumn("cells", F.array_except("cells", F.coalesce("_seen", F.array().cast("array<int>")))).drop("_region", "_seen")
    numbers: dict[str, int] = {}
    rest = {region: len(cells) for region, cells in done.items()}
    rows = []
    for region, site, name, new in found:
        numbers[region] = numbers.get(region, 0) + 1
        rest[region] -= new
        rows.append((region, numbers[region], site, name, new, rest[region]))
    return spark.createDataFrame(rows, "region string, pick int, site string, site_name string, n_new long, n_left long")
