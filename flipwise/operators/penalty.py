"""The penalty of an L1-penalised model, chosen over all penalties by cross-validation.

Between a few knots every coefficient is a straight line in the penalty, and a fold's
squared error follows from its sums.  So one aggregation by fold gives the whole curve of
the error over the penalty, and its lowest point lies at a knot or where a parabola turns.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from .regression import Moments, solve_lasso, total_moments

#: Penalties below this share of the largest useful one stand for the limit towards 0.
SMALLEST = 1e-12


def lasso_path(m: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Falling penalties, and the coefficients at each; in between both run straight.

    A feature that others of the active ones add up to never becomes active.
    """
    p = len(m.mean) - 1
    cov = m.cross / m.n
    spread = np.sqrt(np.clip(np.diag(cov)[:p], 0.0, None))
    live = np.flatnonzero(spread > 0)
    d = spread[live]
    gram, target, price = cov[np.ix_(live, live)] / np.outer(d, d), cov[live, p] / d, 1 / d
    u, active, sign, barred = np.zeros(len(live)), [], np.zeros(len(live)), set()
    penalty = float(np.max(np.abs(target) / price, initial=0.0))
    knots, weights = [penalty], [np.zeros(p)]
    dropped = None
    for _ in range(50 * (len(live) + 1)):
        if penalty <= 0:
            break
        rest = target - gram @ u
        for j in range(len(live)):
            if j not in active and j not in barred and j != dropped and abs(rest[j]) >= penalty * price[j] * (1 - 1e-10):
                block = gram[np.ix_([*active, j], [*active, j])]
                if np.linalg.cond(block) > 1e11:
                    barred.add(j)
                else:
                    active.append(j)
                    sign[j] = np.sign(rest[j])
        slope = np.zeros(len(live))
        if active:
            slope[active] = np.linalg.solve(gram[np.ix_(active, active)], price[active] * sign[active])
        change, step, dropped = gram @ slope, penalty, None
        for j in range(len(live)):
            if j in active:
                if u[j] * slope[j] < 0 and -u[j] / slope[j] < step:
                    step, dropped = -u[j] / slope[j], j
            elif j not in barred:
                for side in (1, -1):
                    towards = side * change[j] - price[j]
                    room = side * rest[j] - penalty * price[j]
                    if towards < 0 and 1e-12 * penalty < room / towards < step:
                        step, dropped = room / towards, None
        u = u + step * slope
        penalty = penalty - step if step < penalty else 0.0
        if dropped is not None:
            u[dropped] = 0.0
            active.remove(dropped)
        w = np.zeros(p)
        w[live] = u / d
        knots.append(penalty)
        weights.append(w)
    return np.array(knots), np.array(weights)


def squared_error(part: Moments, train: Moments, w: np.ndarray) -> float:
    """Mean squared error on ``part`` of the model with coefficients ``w`` and the intercept that ``train`` gives it."""
    residual = np.append(-w, 1.0)
    return float(residual @ part.cross @ residual / part.n + (residual @ (part.mean - train.mean)) ** 2)


def mean_error(parts: Mapping[object, Moments], penalty: float) -> float:
    """Mean over the folds of the squared error of the model fitted on all others."""
    total = total_moments(parts)
    return float(np.mean([squared_error(part, total - part, solve_lasso(total - part, penalty)[1]) for part in parts.values()]))


def best_penalty(parts: Mapping[object, Moments], also: float) -> float:
    """The penalty with the smallest :func:`mean_error`, ``also`` being one of those compared."""
    total = total_moments(parts)
    folds = [(part, total - part, *lasso_path(total - part)) for part in parts.values()]
    knots = np.unique(np.concatenate([[0.0, also], *[k for _, _, k, _ in folds]]))

    def error(penalty: float) -> float:
        return float(np.mean([squared_error(part, train, np.array([np.interp(penalty, k[::-1], w[::-1]) for w in path.T]))
                              for part, train, k, path in folds]))

    found = [(error(k), k) for k in knots]
    for (left, a), (right, b) in zip(found, found[1:].copy()):
        middle = error((a + b) / 2)
        bend = left + right - 2 * middle
        if bend > 0:
            turn = (a + b) / 2 + (b - a) * (left - right) / (4 * bend)
            if a < turn < b:
                found.append((error(turn), turn))
    lowest = min(found)[1]
    lowest = float(max(lowest, SMALLEST * knots[-1]))
    return lowest if mean_error(parts, lowest) <= mean_error(parts, also) else also
