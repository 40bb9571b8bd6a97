"""Roll leaf rows up the chain -> store -> department hierarchy.

Leaves keep their rows; parents come from one aggregate over grouping sets,
each task summing its own rows first, so a large store or a busy week is
reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierforecast.spec import TIME


def roll_up(leaf: DataFrame, measures: dict[str, Column], by: tuple[str, ...] = (),
            leaf_measures: dict[str, Column] | None = None) -> DataFrame:
    """Leaf rows at level 'dept' plus aggregates per (store, date) at 'store' and per date at 'chain'.

    `measures` maps output names to aggregate expressions for the parents;
    `leaf_measures` maps the same names to row expressions for the leaves
    (default: the column of that name). `by` columns, such as the method,
    are kept on every level.
    """
    leaf_measures = leaf_measures or {name: F.col(name) for name in measures}
    leaves = leaf.select(*by, F.lit("dept").alias("level"), "store", "dept", TIME,
                         *[expr.alias(name) for name, expr in leaf_measures.items()])
    parents = (leaf.groupingSets([[*by, "store", TIME], [*by, TIME]], *by, "store", TIME)
                   .agg(*[expr.alias(name) for name, expr in measures.items()],
                        F.grouping("store").alias("__g")))
    parents = parents.select(
        *by, F.when(F.col("__g") == 0, F.lit("store")).otherwise(F.lit("chain")).alias("level"),
        "store", F.lit(None).cast("int").alias("dept"), TIME, *measures)
    return leaves.unionByName(parents)
