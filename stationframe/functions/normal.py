"""The normal distribution in built-in expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of Wichura's algorithm AS 241 (PPND16), from the constant term on: numerators and
# denominators for the middle of the distribution and for its tails.
MIDDLE = ([3.3871328727963666080, 133.14166789178437745, 1971.5909503065514427, 13731.693765509461125,
           45921.953931549871457, 67265.770927008700853, 33430.575583588128105, 2509.0809287301226727],
          [1.0, 42.313330701600911252, 687.18700749205790830, 5394.1960214247511077,
           21213.794301586595867, 39307.895800092710610, 28729.085735721942674, 5226.4952788528545610])
TAIL = ([1.42343711074968357734, 4.63033784615654529590, 5.76949722146069140550, 3.64784832476320460504,
         1.27045825245236838258, 0.241780725177450611770, 0.0227238449892691845833, 0.000774545014278341407640],
        [1.0, 2.05319162663775882187, 1.67638483018380384940, 0.689767334985100004550,
         0.148103976427480074590, 0.0151986665636164571966, 0.000547593808499534494600, 0.00000000105075007164441684324])


def _ratio(x: Column, parts: tuple[list[float], list[float]]) -> Column:
    above, below = (reduce(lambda held, c: held * x + F.lit(c), reversed(p[:-1]), F.lit(p[-1])) for p in parts)
    return above / below


def normal_quantile(p: Column) -> Column:
    """The x below which a standard normal variable lies with probability ``p``.

    Exact to 15 digits for ``p`` from 1.4e-11 to 1 - 1.4e-11; null outside.
    """
    q = p - 0.5
    r = F.sqrt(-F.ln(F.least(p, 1 - p)))
    tail = F.signum(q) * _ratio(r - 1.6, TAIL)
    return (F.when(F.abs(q) <= 0.425, q * _ratio(0.180625 - q * q, MIDDLE))
            .when(p.between(1.4e-11, 1 - 1.4e-11), tail))
