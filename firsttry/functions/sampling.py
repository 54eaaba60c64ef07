"""Hash-based Poisson bootstrap sampling, deterministic across task retries."""

import itertools
import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# With a mean of 1, the probability of exceeding this count is below 1e-13.
MAX_DRAWS = 15


def poisson_cdf(mean: float) -> list[float]:
    """Return the Poisson CDF at 0, 1, ..., ``MAX_DRAWS - 1``."""
    pmf = (
        math.exp(-mean) * mean**count / math.factorial(count)
        for count in range(MAX_DRAWS)
    )
    return list(itertools.accumulate(pmf))


def poisson_count(row_hash: Column, mean: float = 1.0) -> Column:
    """Map a row's 64-bit hash to the number of times it appears in a bootstrap sample."""
    uniform = row_hash / 2.0**64 + 0.5
    counts = (
        when(uniform < cum_prob, count)
        for count, cum_prob in enumerate(poisson_cdf(mean))
    )
    return coalesce(*counts, lit(MAX_DRAWS))
