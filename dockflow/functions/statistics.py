"""Critical values for confidence intervals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 97.5 percent quantile of the normal distribution, and of Student's t with 1 to 9 degrees of
# freedom.
_Z_CRITICAL_95 = 1.959964
_T_CRITICAL_95 = (
    12.7062,
    4.3027,
    3.1824,
    2.7764,
    2.5706,
    2.4469,
    2.3646,
    2.3060,
    2.2622,
)


def t_critical_95(dof: Column) -> Column:
    """Return the two-sided 95 percent t critical value, or null for zero degrees of freedom.

    Values beyond the lookup table use the Cornish-Fisher expansion, accurate to three decimals.
    """
    z = _Z_CRITICAL_95
    terms = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    )
    expansion = z + sum(term / F.pow(dof, power) for power, term in enumerate(terms, 1))
    lookup_value = F.get(F.lit(list(_T_CRITICAL_95)), (dof - 1).cast("int"))
    return F.when(dof > len(_T_CRITICAL_95), expansion).otherwise(lookup_value)
