"""Predict a listing's price from its category and brand.

The model is multiplicative: the market's median price times one factor each for subcategory, brand
and category key. Factors are fitted sequentially, each as the median residual of the previous
ones, which makes them robust to one-rouble placeholder prices and other outliers.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.columns import AD_KEY, CATEGORY_KEY
from shelfgap.functions.keys import cast_keys_to_string
from shelfgap.functions.numbers import parse_price
from shelfgap.operators.latest import latest_rows
from shelfgap.operators.market import SIGHTING_ORDER
from shelfgap.operators.skew import small_lookup_join
from shelfgap.sources.exports import write_json, write_table
from shelfgap.sources.workspace import materialise

# Grouping columns for each factor, in fitting order.
_FACTOR_COLUMNS = {
    "market": [],
    "subcategory": CATEGORY_KEY[:2],
    "brand": ["marka"],
    "key": CATEGORY_KEY,
}
_FEATURE_COLUMNS = [*CATEGORY_KEY, "marka"]


@dataclass(frozen=True)
class PriceModel:
    """Multiplicative price model with one table per factor; ``effect`` holds the factor's log."""

    factors: dict[str, DataFrame]

    @classmethod
    def fit(cls, ads: DataFrame, path: str) -> "PriceModel":
        """Fit on a materialised table of ads with a positive ``amount`` and save to ``path``."""
        model = cls({})
        for name, columns in _FACTOR_COLUMNS.items():
            # One zero-effect pseudo-observation shrinks small groups towards the broader estimate.
            shrinkage = "count(*) / (count(*) + 1)" if columns else "1"
            effect = F.expr(
                f"{_binned_median_sql('ln(amount) - estimate')} * {shrinkage} AS effect"
            )
            fitted = model._with_estimate(ads).groupBy(columns).agg(effect)
            model = cls(model.factors | {name: write_table(fitted, f"{path}/{name}")})
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a model saved by :meth:`fit`."""
        return cls(
            {name: spark.read.parquet(f"{path}/{name}") for name in _FACTOR_COLUMNS}
        )

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_amount`` to three significant digits. An empty model returns no rows."""
        estimated = self._with_estimate(listings.withColumn("listing", F.struct("*")))
        return estimated.filter("estimate IS NOT NULL").selectExpr(
            "listing.*",
            "double(format_string('%.2e', exp(estimate))) AS predicted_amount",
        )

    def _with_estimate(self, df: DataFrame) -> DataFrame:
        """Add the sum of the effects as ``estimate``. Unseen groups contribute zero."""
        keyed = df.withColumns(
            dict(zip(_FEATURE_COLUMNS, cast_keys_to_string(_FEATURE_COLUMNS)))
        )
        estimated = keyed.withColumn("estimate", F.lit(0.0))
        for name, factor in self.factors.items():
            if columns := _FACTOR_COLUMNS[name]:
                estimated = small_lookup_join(
                    estimated,
                    factor,
                    columns,
                    "left",
                    salt_by=df.columns,
                    sampled_from=keyed,
                )
                effect = F.zeroifnull("effect")
            else:
                effect = factor.scalar()
            estimated = estimated.withColumn(
                "estimate", F.col("estimate") + effect
            ).drop("effect")
        return estimated


def train_price_model(
    sightings: DataFrame, held_out_from: datetime, out_dir: str
) -> DataFrame:
    """Train on ads last seen before ``held_out_from`` and predict prices for the rest.

    Writes ``model``, ``predictions`` and their ``error`` to ``out_dir``. The error is the median of
    ``|ln(predicted / amount)|``, reported with a baseline that always predicts the market median.
    """
    priced = sightings.withColumn("amount", parse_price())
    latest = latest_rows(
        priced, AD_KEY, SIGHTING_ORDER, ["seen_at", "amount", *_FEATURE_COLUMNS]
    )
    ads = materialise(latest.filter("amount IS NOT NULL"), "priced-ads")
    is_held_out = F.expr(f"seen_at >= TIMESTAMP_NTZ '{held_out_from}'")
    model = PriceModel.fit(ads.filter(~is_held_out), f"{out_dir}/model")
    predicted = model.predict(ads.filter(is_held_out)).select(
        *AD_KEY, "amount", "predicted_amount"
    )
    predictions = write_table(predicted, f"{out_dir}/predictions")

    error = predictions.withColumn(
        "typical", model.factors["market"].scalar()
    ).selectExpr(
        "count(*) AS n_held_out",
        f"{_binned_median_sql('abs(ln(predicted_amount / amount))')} AS median_log_error",
        f"{_binned_median_sql('abs(typical - ln(amount))')} AS median_log_error_of_one_price",
    )
    write_json(error, f"{out_dir}/error")
    return predictions


def _binned_median_sql(log_expr: str) -> str:
    """Return SQL for the median over bins of 0.001, which keep an exact median's state small."""
    return f"median(rint(({log_expr}) * 1000)) / 1000"
