"""What happened near an accident: counts of earlier ones, and clusters of any shape.

Places are metres on a flat grid. Joins over a distance go through grid cells, so a place
meets only those of the cells around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadprep.operators.components import connected_components
from roadprep.session import checkpoint


def _cell(side: str, width: int) -> Column:
    return F.floor(F.col(side) / F.lit(width)).cast("long")


def earlier_nearby(reports: DataFrame, days: int = 365, metres: int = 1000) -> DataFrame:
    """Each report with the number of other accidents nearby in the ``days`` before it.

    ``reports`` has key, day, east, north and severe, one row per report, none of them NULL. An
    accident (key) with several such reports counts once, and as severe if one of those is.
    Adds n_earlier and n_earlier_severe. A report looks into the few cells of twice the
    distance and the two periods that its circle and time span touch. Pairs are added up where
    they meet; only those with an accident of several reports are brought together first.
    """
    own = ["key", "day", "east", "north"]
    period = F.floor(F.unix_date("day") / F.lit(days))
    several = reports.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", F.col("key").alias("several"))
    there = (reports.join(several, "key", "left")
             .select(F.col("key").alias("other"), "several", F.col("day").alias("then"), F.col("east").alias("x"),
                     F.col("north").alias("y"), "severe", _cell("east", 2 * metres).alias("cell_east"),
                     _cell("north", 2 * metres).alias("cell_north"), period.alias("period")))

    def touched(value: Column, low: int, high: int, width: int, name: str) -> Column:
        return F.explode(F.sequence(F.floor((value + low) / width), F.floor((value + high) / width))).alias(name)

    here = (reports.select(*own, touched(F.col("east"), -metres, metres, 2 * metres, "cell_east"))
            .select("*", touched(F.col("north"), -metres, metres, 2 * metres, "cell_north"))
            .select("*", touched(F.unix_date("day"), -days, -1, days, "period")))

    def accidents(n: str) -> Column:
        return F.when(F.col("several").isNull(), F.col(n)).otherwise(F.least(F.col(n), F.lit(1)))

    apart = (F.col("east") - F.col("x")) ** 2 + (F.col("north") - F.col("y")) ** 2
    counts = (here.join(there, ["cell_east", "cell_north", "period"])
              .where((apart <= metres ** 2) & F.datediff("day", "then").between(1, days) & (F.col("key") != F.col("other")))
              .groupBy(*own, "several").agg(F.count("*").alias("n"), F.count_if("severe").alias("n_severe"))
              .groupBy(*own).agg(F.sum(accidents("n")).alias("n_earlier"), F.sum(accidents("n_severe")).alias("n_earlier_severe")))
    return reports.select(*own).join(counts, own, "left").fillna(0, ["n_earlier", "n_earlier_severe"])


def dense_clusters(rows: DataFrame, metres: int = 1000, least: int = 5) -> DataFrame:
    """Clusters of accidents that lie close together, whatever shape they form.

    ``rows`` has key, east, north and fatal, none of them NULL; repeated rows change nothing. A
    place is dense if at least ``least`` accidents lie within ``metres`` of it. Dense places
    that are linked by steps of at most ``metres`` over dense places form a cluster, and all
    accidents near one of them belong to it. Returns cluster_east and cluster_north (the
    first dense place by east, then north), n_accidents and n_fatal.

    Cells are so small that two places of one are always near each other: where a cell has
    enough accidents itself, all its places are dense and belong together without a look at
    any pair. Only the few places of other cells are compared with what surrounds them.
    """
    width = int(metres / 2 ** 0.5)
    place = ["east", "north", "cell_east", "cell_north"]
    reports = checkpoint(rows.select("key", "east", "north", "fatal", _cell("east", width).alias("cell_east"),
                                     _cell("north", width).alias("cell_north"))
                         .groupBy("key", *place).agg(F.max("fatal").alias("fatal")))

    def around(here: DataFrame, there: DataFrame) -> DataFrame:
        """Rows of both frames within the distance; columns of ``there`` begin with near_."""
        reach = -(-metres // width)
        steps = F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"))
                          for x in range(-reach, reach + 1) for y in range(-reach, reach + 1)))
        there = there.select(*(F.col(name).alias(f"near_{name}") for name in there.columns))
        apart = (F.col("east") - F.col("near_east")) ** 2 + (F.col("north") - F.col("near_north")) ** 2
        return (here.select("*", F.explode(steps).alias("step"))
                .join(there, (F.col("cell_east") + F.col("step.x") == F.col("near_cell_east"))
                      & (F.col("cell_north") + F.col("step.y") == F.col("near_cell_north")) & (apart <= metres ** 2)))

    cells = reports.groupBy("cell_east", "cell_north").agg((F.count_distinct("key") >= least).alias("full"))
    places = reports.select(*place).distinct().join(cells, ["cell_east", "cell_north"])
    thin = places.where("not full").select(*place)
    dense = (around(thin, reports.select("key", *place)).groupBy(*place).agg(F.count_distinct("near_key").alias("n"))
             .where(F.col("n") >= least).select(*place))
    dense = checkpoint(places.where("full").select(*place).unionByName(dense))
    number = F.expr("cell_east * 4294967296 + cell_north")
    near_number = F.expr("near_cell_east * 4294967296 + near_cell_north")
    links = around(dense, dense).where(number < near_number).select(number.alias("a"), near_number.alias("b")).distinct()
    linked = connected_components(links)
    dense = checkpoint(dense.join(linked, F.col("node") == number, "left")
                       .select(*place, F.coalesce("component", number).alias("cluster")))
    inside = reports.join(dense, place).select("cluster", "key", "fatal")
    beside = (around(reports.join(dense, place, "left_anti").select("key", "fatal", *place), dense)
              .select(F.col("near_cluster").alias("cluster"), "key", "fatal"))
    first = dense.groupBy("cluster").agg(F.min(F.struct("east", "north")).alias("first"))
    return (inside.unionByName(beside).groupBy("cluster", "key").agg(F.max("fatal").alias("fatal"))
            .groupBy("cluster").agg(F.count("*").alias("n_accidents"), F.count_if("fatal").alias("n_fatal"))
            .join(first, "cluster").select(F.col("first.east").alias("cluster_east"), F.col("first.north").alias("cluster_north"),
                                           "n_accidents", "n_fatal"))
