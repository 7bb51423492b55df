"""Forecasts of an addition's first-day return from what was known before it.

One linear model per calendar year is fitted to all events of earlier years.
Events only enter it through sums of products of their inputs, which Spark adds
up per year, so a fit takes the square of the number of inputs and not the
events themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inclusio.sources.prices import EVENT_KEY

CATEGORIES = ["index_name", "sector", "event_type"]
NUMBERS = ["notice_days", "volatility", "log_adv"]

WEIGHTS = "year int, n_train long, inputs array<string>, weights array<double>"


def day1_returns(panel: DataFrame, features: DataFrame) -> DataFrame:
    """First-day return (``actual``) and inputs of each event of the momentum
    panel.  ``volatility`` and ``log_adv`` are those of the last bar up to the
    announcement; events that lack an input are left out."""
    known = F.max_by(F.struct("adv", "volatility"), "date").alias("known")
    before = features.where("date <= announced").groupBy(*EVENT_KEY).agg(known)
    rows = panel.where("day_n = 1").select(*EVENT_KEY, "date", *CATEGORIES, F.col("mean_ret").alias("actual")).join(before, EVENT_KEY)
    notice = (F.datediff("effective", "announced") + 1).cast("double")
    found = rows.where("known.adv > 0").select(
        *EVENT_KEY, "date", "actual", *CATEGORIES, notice.alias("notice_days"), "known.volatility", F.log("known.adv").alias("log_adv")
    )
    return found.dropna(subset=[*CATEGORIES, *NUMBERS])


def _fit(sums: pd.DataFrame) -> pd.DataFrame:
    """Weights of one year's model, for inputs as they are.

    ``sums`` holds the sum of products of each pair of inputs.  Squared errors
    plus squared weights are least; numbers are scaled to mean 0 and deviation 1
    first, and the intercept's weight is free.
    """
    table = sums.pivot(index="a", columns="b", values="total").fillna(0.0)
    table = table.reindex(index=table.columns)
    ones = sums[sums["a"] == "1"].set_index("b")
    n = ones.loc["1", "total"]
    names = [c for c in table.columns if c != "actual"]
    at = {name: i for i, name in enumerate(names)}
    products, target = table.loc[names, names].to_numpy(), table.loc[names, "actual"].to_numpy()
    scale = np.eye(len(names))
    for name in NUMBERS:
        i, mean = at[name], ones.loc[name, "total"] / n
        varied = ones.loc[name, "low"] < ones.loc[name, "high"]
        deviation = ((products[i, i] - n * mean * mean) / (n - 1)) ** 0.5 if varied else np.inf
        scale[i, i], scale[i, at["1"]] = 1 / deviation, -mean / deviation
    penalty = np.eye(len(names))
    penalty[at["1"], at["1"]] = 0
    weights = scale.T @ np.linalg.solve(scale @ products @ scale.T + penalty, scale @ target)
    return pd.DataFrame({"year": [sums["year"].iloc[0]], "n_train": [round(n)], "inputs": [names], "weights": [weights]})


def forecasts_by_year(rows: DataFrame) -> DataFrame:
    """``predicted`` and ``actual`` first-day return of each event of
    :func:`day1_returns`, from a model of all events dated in earlier years, and
    their number ``n_train``.

    Category values that the model has not seen add nothing.  Events of the
    first year have no model and give no rows.  ``rows`` is read twice.
    """
    categories = [F.struct(F.concat(F.lit(f"{c}="), c).alias("name"), F.lit(1.0).alias("value")) for c in CATEGORIES]
    numbers = [F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in [*NUMBERS, "actual"]]
    one = F.struct(F.lit("1").alias("name"), F.lit(1.0).alias("value"))
    dated = rows.select("*", F.year("date").alias("year"), F.array(one, *categories, *numbers).alias("terms"))

    pairs = F.flatten(F.transform("terms", lambda a: F.transform("terms", lambda b: F.struct(a["name"].alias("a"), b["name"].alias("b"), a["value"].alias("x"), b["value"].alias("y")))))
    per_year = dated.select("year", F.explode(pairs).alias("p")).groupBy("year", "p.a", "p.b").agg(F.sum(F.col("p.x") * F.col("p.y")).alias("total"), F.min("p.y").alias("low"), F.max("p.y").alias("high"))
    last = rows.agg(F.max(F.year("date"))).first()[0] or 0
    later = F.explode(F.sequence(F.col("year") + 1, F.lit(last))).alias("year")
    earlier = per_year.where(F.col("year") < last).select(later, "a", "b", "total", "low", "high")
    sums = earlier.groupBy("year", "a", "b").agg(F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"))
    models = sums.groupBy("year").applyInPandas(_fit, WEIGHTS).select("year", "n_train", F.map_from_arrays("inputs", "weights").alias("weights"))

    weighted = lambda total, t: total + t["value"] * F.coalesce(F.try_element_at("weights", t["name"]), F.lit(0.0))
    predicted = F.aggregate(F.filter("terms", lambda t: t["name"] != "actual"), F.lit(0.0), weighted)
    return dated.join(models, "year").select(*EVENT_KEY, "date", predicted.alias("predicted"), "actual", "n_train")
