"""Classification over a small set of classes by summing log-likelihoods.

Log-likelihoods are fixed-point integers, so sums and predictions do not depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    floor,
    lit,
    log,
    struct,
    zeroifnull,
)

LOG_LIKELIHOOD_SCALE = 10_000


def scaled_log_likelihood(likelihood: Column) -> Column:
    """Return the log of a positive likelihood, scaled by ``LOG_LIKELIHOOD_SCALE`` and floored."""
    return floor(log(likelihood) * LOG_LIKELIHOOD_SCALE)


def most_likely_class(log_likelihood_col: str, log_priors: Sequence[int]) -> Column:
    """Aggregate per-class log-likelihood arrays into the class index with the highest posterior."""
    class_scores = (
        struct(
            (zeroifnull(F.sum(col(log_likelihood_col)[index])) + log_prior).alias(
                "evidence"
            ),
            lit(index).alias("index"),
        )
        for index, log_prior in enumerate(log_priors)
    )
    return array_max(array(*class_scores))["index"]
