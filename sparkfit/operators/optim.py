"""Full-batch gradient descent for many small problems in lockstep.

A problem is one model of one data set under one configuration.  The data
enter only through a callback that returns, for the current parameters of
the active problems, the gradient and (for logistic fits) the loss; for
least squares those come from a few moments, for logistic regression from a
pass over the rows.  Everything here works on parameter-sized arrays.

Update rules (one row of ``theta`` per problem, intercept in column 0):
  sgd       theta -= lr * g
  momentum  v = 0.9 v + 0.1 g;             theta -= lr * v
  adagrad   G += g^2;                       theta -= lr * g / (sqrt(G) + eps)
  adam      m = b1 m + (1-b1) g;  s = b2 s + (1-b2) g^2
            theta -= lr * (m / (1-b1^t)) / (sqrt(s / (1-b2^t)) + eps)
Penalties act on every column but the intercept: l1 adds lam*sgn(w) with
sgn(0) = -1, l2 adds 2*lam*w, elastic_net adds lam*(rho*sgn(w) + 2(1-rho)w).
The rate of epoch t is max(rate * 0.95^(t div 100), 1e-6).  A problem stops
when |previous - loss| < tol (previous starts at 1e10), after ``patience``
consecutive epochs with loss >= previous, on a non-finite loss, or at its
epoch budget; its last parameters are kept.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

OPTIMIZERS = {"sgd": 0, "momentum": 1, "adagrad": 2, "adam": 3}
PENALTIES = {"none": 0, None: 0, "l1": 1, "l2": 2, "elastic_net": 3}

# Fixed constants of the update rules and the rate schedule.
BETA1, BETA2, EPS = 0.9, 0.999, 1e-8
MOMENTUM = 0.9
L1_RATIO = 0.5
DECAY, DECAY_EVERY, MIN_RATE = 0.95, 100, 1e-6
START_LOSS = 1e10


@dataclass
class Config:
    optimizer: str = "adam"
    penalty: str | None = None
    reg_lambda: float = 0.01
    learning_rate: float = 0.01
    epochs: int = 1000
    tolerance: float = 1e-6
    patience: int = 50
    decay: bool = True


@dataclass
class Run:
    """State of P problems with D parameters each."""

    configs: list[Config]
    n_params: int
    theta: np.ndarray = field(init=False)

    def __post_init__(self):
        p = len(self.configs)
        self.opt = np.array([OPTIMIZERS[c.optimizer] for c in self.configs])
        self.pen = np.array([PENALTIES[c.penalty] for c in self.configs])
        self.lam = np.array([c.reg_lambda if c.reg_lambda is not None else 0.0 for c in self.configs], float)
        self.rate = np.array([c.learning_rate for c in self.configs], float)
        self.budget = np.array([c.epochs for c in self.configs])
        self.tol = np.array([c.tolerance for c in self.configs], float)
        self.patience = np.array([c.patience for c in self.configs])
        self.decay = np.array([c.decay for c in self.configs])
        self.theta = np.zeros((p, self.n_params))
        self.m = np.zeros_like(self.theta)
        self.s = np.zeros_like(self.theta)
        self.prev = np.full(p, START_LOSS)
        self.bad = np.zeros(p, int)
        self.active = self.budget > 0
        self.epochs = np.zeros(p, int)
        self.loss = np.full(p, np.nan)
        self.history: list[tuple[int, int, float, float]] = []  # (problem, epoch, loss, lr)
        self.shares: dict[int, list[float]] = {}  # problem: share classified right before each update
        self.mask = np.ones(self.n_params)
        self.mask[0] = 0.0

    def rate_at(self, t: int) -> np.ndarray:
        decayed = np.maximum(self.rate * DECAY ** (t // DECAY_EVERY), MIN_RATE)
        return np.where(self.decay, decayed, self.rate)

    def penalty_grad(self, theta: np.ndarray, idx: np.ndarray) -> np.ndarray:
        lam = self.lam[idx][:, None]
        pen = self.pen[idx][:, None]
        sgn = np.where(theta > 0, 1.0, -1.0)
        g = np.where(pen == 1, lam * sgn, 0.0)
        g = np.where(pen == 2, 2 * lam * theta, g)
        g = np.where(pen == 3, lam * (L1_RATIO * sgn + 2 * (1 - L1_RATIO) * theta), g)
        return g * self.mask

    def penalty_loss(self, theta: np.ndarray, idx: np.ndarray) -> np.ndarray:
        w = theta * self.mask
        lam = self.lam[idx]
        pen = self.pen[idx]
        l1 = np.abs(w).sum(1)
        l2 = (w * w).sum(1)
        out = np.where(pen == 1, lam * l1, 0.0)
        out = np.where(pen == 2, lam * l2, out)
        return np.where(pen == 3, lam * (L1_RATIO * l1 + (1 - L1_RATIO) * l2), out)

    def step(self, t: int, idx: np.ndarray, grad: np.ndarray) -> np.ndarray:
        """Apply the update rules to problems ``idx`` with data gradient ``grad``."""
        theta = self.theta[idx]
        g = grad + self.penalty_grad(theta, idx)
        lr = self.rate_at(t)[idx][:, None]
        opt = self.opt[idx][:, None]
        m, s = self.m[idx], self.s[idx]
        m_mom = MOMENTUM * m + (1 - MOMENTUM) * g
        s_ada = s + g * g
        m_adam = BETA1 * m + (1 - BETA1) * g
        s_adam = BETA2 * s + (1 - BETA2) * g * g
        with np.errstate(all="ignore"):
            adam_step = (m_adam / (1 - BETA1 ** t)) / (np.sqrt(s_adam / (1 - BETA2 ** t)) + EPS)
            ada_step = g / (np.sqrt(s_ada) + EPS)
        delta = np.select([opt == 0, opt == 1, opt == 2], [g, m_mom, ada_step], adam_step)
        self.m[idx] = np.select([opt == 1, opt == 3], [m_mom, m_adam], m)
        self.s[idx] = np.select([opt == 2, opt == 3], [s_ada, s_adam], s)
        self.theta[idx] = theta - lr * delta
        return lr[:, 0]

    def record(self, t: int, idx: np.ndarray, loss: np.ndarray, lr: np.ndarray) -> None:
        """Store epoch ``t``'s loss and apply the stop rules."""
        for i, l, r in zip(idx, loss, lr):
            self.history.append((int(i), t, float(l), float(r)))
        self.loss[idx] = loss
        self.epochs[idx] = t
        prev = self.prev[idx]
        with np.errstate(invalid="ignore"):
            converged = np.abs(prev - loss) < self.tol[idx]
            worse = loss >= prev
        bad = np.where(worse, self.bad[idx] + 1, 0)
        self.bad[idx] = bad
        self.prev[idx] = loss
        stop = converged | (bad >= self.patience[idx]) | ~np.isfinite(loss) | (t >= self.budget[idx])
        self.active[idx[stop]] = False

    def accuracies(self, i: int, last: float) -> list[float]:
        """Share classified right after each update of problem ``i``; ``last`` is that of its final parameters."""
        return [*self.shares.get(i, [])[1:], float(last)]

    def running(self) -> np.ndarray:
        return np.flatnonzero(self.active)


def fit_least_squares(run: Run, A: np.ndarray, c: np.ndarray, q: np.ndarray) -> Run:
    """Run least-squares problems from their moments.

    ``A[p] = mean(phi phi^T)``, ``c[p] = mean(phi t)`` and ``q[p] = mean(t^2)``:
    the gradient is ``A theta - c`` and the mean squared error
    ``theta^T A theta - 2 theta^T c + q`` (clamped at 0).
    """
    t = 0
    while True:
        idx = run.running()
        if idx.size == 0:
            return run
        t += 1
        theta = run.theta[idx]
        grad = np.einsum("pij,pj->pi", A[idx], theta) - c[idx]
        lr = run.step(t, idx, grad)
        theta = run.theta[idx]
        with np.errstate(all="ignore"):
            mse = (np.einsum("pi,pij,pj->p", theta, A[idx], theta)
                   - 2 * np.einsum("pi,pi->p", theta, c[idx]) + q[idx])
        loss = np.maximum(mse, 0.0) + run.penalty_loss(theta, idx)
        run.record(t, idx, loss, lr)


def sigmoid(s: np.ndarray) -> np.ndarray:
    """Logistic function, exactly 1 above 500 and 0 below -500."""
    with np.errstate(over="ignore"):
        p = 1.0 / (1.0 + np.exp(-np.clip(s, -500.0, 500.0)))
    return np.where(s > 500, 1.0, np.where(s < -500, 0.0, p))


def logistic_sums(theta: np.ndarray, z: np.ndarray, y: np.ndarray, weight: np.ndarray | float = 1.0) -> np.ndarray:
    """Per problem: [sum (p-y) z, sum (p-y), sum log-loss, count, count right] over rows.

    ``theta`` is (P, 2) as [bias, weight] and ``z`` is (P, n) (each problem may
    see its own feature scaling); ``y`` is (n,), and so is ``weight`` where rows stand for several.
    """
    s = theta[:, 1:2] * z + theta[:, 0:1]
    p = sigmoid(s)
    r = (p - y) * weight
    with np.errstate(divide="ignore"):
        ll = np.where(y == 1, -np.log(p + 1e-8), -np.log(1 - p + 1e-8))
    right = (((p >= 0.5) == (y == 1)) * weight).sum(1)
    return np.stack([(r * z).sum(1), r.sum(1), (ll * weight).sum(1), np.full(len(theta), np.broadcast_to(weight, y.shape).sum()), right], 1)


def fit_logistic(run: Run, sums) -> Run:
    """Run logistic problems; ``sums(t, idx, theta)`` returns ``logistic_sums`` totals.

    The recorded loss is the log-loss before the update plus the penalty after it.
    """
    t = 0
    while True:
        idx = run.running()
        if idx.size == 0:
            return run
        t += 1
        tot = sums(t, idx, run.theta[idx])
        n = np.maximum(tot[:, 3], 1.0)
        grad = np.stack([tot[:, 1] / n, tot[:, 0] / n], 1)
        data_loss = tot[:, 2] / n
        for i, share in zip(idx, tot[:, 4] / n):
            run.shares.setdefault(int(i), []).append(float(share))
        lr = run.step(t, idx, grad)
        loss = data_loss + run.penalty_loss(run.theta[idx], idx)
        run.record(t, idx, loss, lr)
