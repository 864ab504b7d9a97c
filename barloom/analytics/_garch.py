"""Executor-side GARCH(1,1) maximum likelihood estimation for one ticker's daily returns.

For a fixed beta the conditional variance is linear in omega and alpha, so those two are fitted by
Fisher scoring, vectorised over a grid of betas. The grid is then refined around the best beta. The
initial grid search is needed because a single bad tick can make the likelihood multimodal.
"""

import numpy as np
import pandas as pd

RESULT_COLUMNS = ["omega", "alpha", "beta", "log_likelihood", "next_volatility"]

# Slightly below the 0.999 limit, so that rounding error cannot push alpha + beta above it.
_MAX_PERSISTENCE = 0.999 - 1e-12
_BETAS = np.concatenate(
    [
        np.linspace(0, 0.6, 6, endpoint=False),
        1 - np.geomspace(0.4, 1 - _MAX_PERSISTENCE, 14),
    ]
)
_INITIAL_ALPHA_FRACTIONS = (0.02, 0.98)
_SCORING_STEPS = 12
_REFINEMENTS = 2
_REFINED_POINTS = 9


def fit_all(histories: pd.Series) -> pd.DataFrame:
    """Fit a GARCH(1,1) model to each array of returns."""
    return pd.DataFrame([fit(returns) for returns in histories], columns=RESULT_COLUMNS)


def fit(returns: np.ndarray) -> tuple[float, ...]:
    """Estimate the ``RESULT_COLUMNS`` values. ``returns`` must be time-ordered and not all zero."""
    scale = np.mean(np.square(returns))
    sq_returns = np.square(returns) / scale

    grid = _BETAS
    beta = np.tile(grid, len(_INITIAL_ALPHA_FRACTIONS))
    alpha = np.repeat(_INITIAL_ALPHA_FRACTIONS, len(grid)) * (_MAX_PERSISTENCE - beta)
    omega, alpha, beta = _optimize_params(sq_returns, 1 - alpha - beta, alpha, beta)
    for _ in range(_REFINEMENTS):
        best_idx = np.searchsorted(grid, beta)
        lower = grid[max(best_idx - 1, 0)]
        upper = grid[min(best_idx + 1, len(grid) - 1)]
        grid = np.union1d(np.linspace(lower, upper, _REFINED_POINTS), beta)
        rescale = (1 - grid) / (1 - beta)
        omega, alpha, beta = _optimize_params(
            sq_returns, omega * rescale, alpha * rescale, grid
        )

    omega_coef, alpha_coef, decay = (
        component[0]
        for component in _variance_components(
            np.append(sq_returns, 0), np.array([beta])
        )
    )
    variances = omega * omega_coef + alpha * alpha_coef + decay
    deviance = _deviance(sq_returns, variances[:-1]) + len(returns) * np.log(
        2 * np.pi * scale
    )
    return omega * scale, alpha, beta, -deviance / 2, np.sqrt(variances[-1] * scale)


def _variance_components(
    sq_returns: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the coefficients of omega, alpha and the unit initial variance, per beta and day."""
    beta = beta[:, None]
    decay = beta ** np.arange(len(sq_returns))
    alpha_coef = np.tile(np.append(0, sq_returns[:-1]), (len(beta), 1))
    lag = 1
    while lag < len(sq_returns):
        alpha_coef[:, lag:] += decay[:, [lag]] * alpha_coef[:, :-lag]
        lag *= 2
    return (1 - decay) / (1 - beta), alpha_coef, decay


def _deviance(sq_returns: np.ndarray, variances: np.ndarray) -> np.ndarray:
    return (np.log(variances) + sq_returns / variances).sum(axis=-1)


def _optimize_params(
    sq_returns: np.ndarray, omega: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[float, float, float]:
    """Fit omega and alpha from each initial guess with beta fixed; return the best parameters."""
    omega_coef, alpha_coef, decay = _variance_components(sq_returns, beta)
    max_alpha = np.maximum(_MAX_PERSISTENCE - beta, 0)
    alpha = np.minimum(alpha, max_alpha)
    variances = omega[:, None] * omega_coef + alpha[:, None] * alpha_coef + decay
    deviance = _deviance(sq_returns, variances)
    step_size = np.ones(len(beta))
    for _ in range(_SCORING_STEPS):
        omega_step, alpha_step = _scoring_step(
            omega_coef / variances,
            alpha_coef / variances,
            sq_returns / variances - 1,
            alpha,
            max_alpha,
        )
        new_omega = omega + step_size * np.maximum(omega_step, -0.999 * omega)
        new_alpha = alpha + step_size * alpha_step
        new_variances = (
            new_omega[:, None] * omega_coef + new_alpha[:, None] * alpha_coef + decay
        )
        new_deviance = _deviance(sq_returns, new_variances)

        improved = new_deviance < deviance
        omega = np.where(improved, new_omega, omega)
        alpha = np.where(improved, new_alpha, alpha)
        variances[improved], deviance[improved] = (
            new_variances[improved],
            new_deviance[improved],
        )
        step_size = np.where(improved, np.minimum(2 * step_size, 1), step_size / 4)
    best_idx = deviance.argmin()
    return omega[best_idx], alpha[best_idx], beta[best_idx]


def _scoring_step(
    omega_grad: np.ndarray,
    alpha_grad: np.ndarray,
    residuals: np.ndarray,
    alpha: np.ndarray,
    max_alpha: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Regress the residuals on both gradients for a Fisher step, with alpha in [0, max_alpha]."""
    omega_info = np.vecdot(omega_grad, omega_grad)
    alpha_info = np.vecdot(alpha_grad, alpha_grad)
    omega_score = np.vecdot(omega_grad, residuals)
    alpha_score = np.vecdot(alpha_grad, residuals)
    cross_info = np.vecdot(omega_grad, alpha_grad)
    diag_product = omega_info * alpha_info
    determinant = np.maximum(
        diag_product - cross_info * cross_info, 1e-12 * diag_product + 1e-100
    )
    unconstrained_step = (
        omega_info * alpha_score - cross_info * omega_score
    ) / determinant
    alpha_step = np.clip(alpha + unconstrained_step, 0, max_alpha) - alpha
    return (omega_score - cross_info * alpha_step) / omega_info, alpha_step
