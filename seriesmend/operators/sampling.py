"""Table samplers that feed range planning.

``group`` stands for an input split (a source file) and ``order_by`` for the
order of rows inside it. Every sampler is repeatable: the same input gives the
same sample whatever the partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmend.operators.ranks import positions


def first_groups(df: DataFrame, group: str, max_groups: int) -> DataFrame:
    """The first ``max_groups`` groups in order, with their row counts."""
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("_size")).orderBy(group).limit(max_groups)


def sample_head(df: DataFrame, group: str, order_by: str, n: int, max_groups: int) -> DataFrame:
    """First rows of the first ``g = min(max_groups, groups)`` groups.

    Group ``i`` (0-based) gives rows until the total taken from groups 0..i
    reaches ``(i+1)*q`` with ``q = n div g``, or until it runs out, so later
    groups make up an earlier shortfall. With ``S_i`` the running group size,
    the running take is ``S_i + least(0, min over j<=i of ((j+1)*q - S_j))``.
    """
    groups = first_groups(df, group, max_groups)
    upto = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, 0)
    # At most max_groups rows: ordering them in one task is bounded.
    g = groups.withColumn("_i", F.row_number().over(Window.orderBy(group)) - 1).withColumn(
        "_g", F.count(F.lit(1)).over(Window.partitionBy())
    )
    g = g.withColumn("_q", F.floor(F.lit(n) / F.col("_g")).cast("long"))
    g = g.withColumn("_S", F.sum("_size").over(upto))
    g = g.withColumn("_slack", F.min((F.col("_i") + 1) * F.col("_q") - F.col("_S")).over(upto))
    g = g.withColumn("_T", F.col("_S") + F.least(F.lit(0), F.col("_slack")))
    g = g.withColumn("_take", F.col("_T") - F.coalesce(F.lag("_T").over(Window.orderBy(group)), F.lit(0)))
    take = g.select(group, "_take")
    rows = df.join(F.broadcast(take), group)
    # The literal bound lets Spark keep at most n rows per group before the shuffle.
    rn = F.row_number().over(Window.partitionBy(group).orderBy(order_by))
    ranked = rows.withColumn("_rn", rn).filter(F.col("_rn") <= n)
    return ranked.filter(F.col("_rn") <= F.col("_take")).drop("_rn", "_take")


def sample_interval(df: DataFrame, group: str, order_by: str, fraction: str | Decimal, max_groups: int) -> DataFrame:
    """Evenly spaced rows of the first ``max_groups`` groups, counted across them.

    Row ``r`` (1-based, across the groups in order) is kept when
    ``ceil(r*f) > ceil((r-1)*f)``, with ``f`` an exact decimal.
    """
    f = Decimal(str(fraction))
    if not (0 < f <= 1):
        raise ValueError("fraction must be in (0, 1]")
    groups = first_groups(df, group, max_groups).select(group)
    rows = df.join(F.broadcast(groups), group)
    ranked = positions(rows, [group, order_by], out="_p").withColumn("r", F.col("_p") + 1).drop("_p")
    fl = F.lit(f)
    keep = F.ceil(F.col("r") * fl) > F.ceil((F.col("r") - 1) * fl)
    return ranked.filter(keep)


def md5_unit(seed: int, id_col: str) -> "F.Column":
    """First eight hex digits of md5('<seed>:<id>') as an unsigned number over 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def sample_random(df: DataFrame, id_col: str, fraction: float, n: int, seed: int) -> DataFrame:
    """Repeatable Bernoulli sample on a hash of ``id_col``, capped at the ``n``
    smallest ``(h, id)``; the cap is a top-k, kept per task before merging."""
    hashed = df.withColumn("h", md5_unit(seed, id_col))
    return hashed.filter(F.col("h") <= fraction).orderBy("h", id_col).limit(n)
