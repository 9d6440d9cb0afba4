"""Factor models and their training algorithms."""

from viewrec.models.factors import FactorModel
from viewrec.models.gradient import Logistic, SquaredError, Warp
from viewrec.models.least_squares import ImplicitLeastSquares, fit_implicit
from viewrec.models.training import fit_explicit, fit_ranking

__all__ = [
    "FactorModel",
    "ImplicitLeastSquares",
    "Logistic",
    "SquaredError",
    "Warp",
    "fit_explicit",
    "fit_implicit",
    "fit_ranking",
]
