"""BG/NBD purchase model and Gamma-Gamma spend model: fitting and scoring.

Fitting is penalised maximum likelihood.  The customer features are first
compressed to one weighted row per distinct ``(x, t, T)`` (or ``(x, m)``) and
cut from their lineage; each optimisation step is then one Spark aggregation
that sums the log-likelihood, its gradient and its Hessian at the current
parameters.  Terms that depend on the order count alone, among them all gamma
functions, are summed over one row per distinct count.  The Spark driver holds
only the three or four parameters and takes a damped Newton step.  Customers are
never collected.

Scoring is column arithmetic, but for the Gauss hypergeometric series of the
expected-purchases formula: numpy sums it for a batch of customers at a time, so
the package has to be importable on the executors.

Formulas follow Fader, Hardie and Lee (2005) for BG/NBD and Fader and Hardie
(2013) for Gamma-Gamma.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from typing import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnicrm.functions.special import digamma, log_gamma, trigamma
from omnicrm.storage import durable

PURCHASE_PENALTY = 0.001
SPEND_PENALTY = 0.01
WEEKS_PER_MONTH = 4.345
# Data periods per month for each time unit of the features.
PERIODS_PER_MONTH = {"W": 4.345, "D": 30.0, "H": 720.0, "M": 1.0}


class NoValidCustomersError(ValueError):
    """No customer can be used to fit a model."""


class FitDidNotConvergeError(RuntimeError):
    """The optimiser ran out of steps."""


@dataclass(frozen=True)
class PurchaseModel:
    """Fitted BG/NBD parameters (alpha in the features' time unit)."""

    r: float
    alpha: float
    a: float
    b: float
    n_customers: int = 0

    def as_dict(self) -> dict:
        return asdict(self)


@dataclass(frozen=True)
class SpendModel:
    """Fitted Gamma-Gamma parameters."""

    p: float
    q: float
    v: float
    n_customers: int = 0

    def as_dict(self) -> dict:
        return asdict(self)


# ---------------------------------------------------------------------------
# Validity rules


def purchase_valid(x: Column, t: Column, T: Column) -> Column:
    """Rows the purchase model can use: whole x >= 0 and 0 <= t <= T."""
    return x.isNotNull() & t.isNotNull() & T.isNotNull() & (x >= 0) & (t >= 0) & (t <= T)


def spend_valid(x: Column, m: Column) -> Column:
    """Rows the spend model can use: x > 0 and m > 0."""
    return x.isNotNull() & m.isNotNull() & (x > 0) & (m > 0)


# ---------------------------------------------------------------------------
# Optimiser (runs on the Spark driver over a handful of numbers)


def _damped_step(g: np.ndarray, H: np.ndarray, mu: float, max_norm: float = 3.0) -> np.ndarray:
    k = len(g)
    mu = max(mu, 0.0)
    for _ in range(60):
        try:
            L = np.linalg.cholesky(H + mu * np.eye(k))
            step = -np.linalg.solve(L.T, np.linalg.solve(L, g))
            norm = float(np.max(np.abs(step)))
            if norm > max_norm:
                step *= max_norm / norm
            return step
        except np.linalg.LinAlgError:
            mu = max(mu * 10.0, 1e-6 * max(1.0, float(np.max(np.abs(np.diag(H))))))
    step = -g
    norm = float(np.max(np.abs(step)))
    return step * (max_norm / norm) if norm > max_norm else step


class _Problem:
    """State of one damped-Newton minimisation."""

    def __init__(self, theta0: Sequence[float], grad_tol: float):
        self.theta = np.asarray(theta0, dtype=float)
        self.grad_tol = grad_tol
        self.best = None  # (theta, f)
        self.mu = 0.0
        self.last_step = None
        self.done = False

    def update(self, f: float, g: np.ndarray, H: np.ndarray) -> None:
        best = self.best
        # Sums over many customers differ by rounding once the steps are tiny.
        if best is not None and not (f <= best[1] + 1e-12 * max(1.0, abs(best[1]))):
            # The step overshot: retry a shorter one along the same direction.
            self.last_step = 0.3 * self.last_step
            self.theta = best[0] + self.last_step
            return
        stalled = best is not None and self.last_step is not None and float(np.max(np.abs(self.last_step))) < 1e-10
        self.best = (self.theta, f)
        if not np.all(np.isfinite(g)):
            raise FitDidNotConvergeError(f"gradient is not finite at {np.exp(self.theta)}")
        if float(np.max(np.abs(g))) < self.grad_tol or stalled:
            self.done = True
            return
        self.mu = self.mu / 10.0 if self.mu > 1e-9 else 0.0
        self.last_step = _damped_step(g, H, self.mu)
        self.theta = self.theta + self.last_step


def minimise(evaluate: Callable[[dict], dict], starts: dict, *, grad_tol: float = 1e-8, max_iter: int = 200) -> dict:
    """Minimise several independent smooth functions in lockstep.

    ``starts`` maps a problem key to its starting point.  Each iteration asks
    ``evaluate`` -- in one call, i.e. one Spark job for all problems -- for the
    value, gradient and Hessian at every unfinished problem's point and takes a
    Levenberg-Marquardt damped Newton step; a step that does not lower the value
    is retried shorter.  Returns the minimiser of each problem.
    """
    problems = {key: _Problem(theta, grad_tol) for key, theta in starts.items()}
    for _ in range(max_iter):
        open_ = {key: pr for key, pr in problems.items() if not pr.done}
        if not open_:
            return {key: pr.best[0] for key, pr in problems.items()}
        values = evaluate({key: pr.theta for key, pr in open_.items()})
        for key, pr in open_.items():
            pr.update(*values[key])
    stuck = {key: np.exp(pr.theta) for key, pr in problems.items() if not pr.done}
    raise FitDidNotConvergeError(f"no convergence after {max_iter} steps; last parameters {stuck}")


# ---------------------------------------------------------------------------
# Likelihood sums


@dataclass(frozen=True)
class _Terms:
    """Part of a log-likelihood: ``sums`` maps "ll", "g<i>" and "h<i><j>" (i <= j) to its
    value, gradient and Hessian per row; what is left out is zero.  Each stage names
    subterms that later ones share, which keeps the generated code small."""

    stages: list[dict[str, Column]]
    sums: dict[str, Column]


def _likelihood(parts: list[tuple[DataFrame, _Terms]], names: list[str], penalty: float, weights: dict):
    """Build an evaluator {problem: log parameters} -> {problem: (objective, gradient, Hessian)},
    the derivatives in log space.  Rows name their problem by its place in ``weights``
    (``_problem``) and count ``_w`` times; all problems are summed in one job."""
    k, numbers = len(names), {key: i for i, key in enumerate(weights)}
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    wanted = ["ll", *[f"g{i}" for i in range(k)], *[f"h{i}{j}" for i, j in pairs]]

    def evaluate(points: dict) -> dict:
        params = {numbers[key]: np.exp(theta) for key, theta in points.items()}
        # A row looks its parameters up, so that the generated code is the same at every step.
        places = [params.get(i, np.ones(k)) for i in range(len(numbers))]
        table = F.array(*[F.struct(*[F.lit(float(v)).alias(nm) for nm, v in zip(names, ps)]) for ps in places])
        sums = None
        for data, terms in parts:
            rows = data.where(F.col("_problem").isin(list(params))).withColumn("_p", F.element_at(table, F.col("_problem") + 1))
            for stage in terms.stages:
                rows = rows.select("*", *[col.alias(nm) for nm, col in stage.items()])
            part = rows.groupBy("_problem").agg(
                *[(F.sum(F.col("_w") * terms.sums[nm]) if nm in terms.sums else F.lit(0.0)).alias(nm) for nm in wanted]
            )
            sums = part if sums is None else sums.unionByName(part)
        totals = {i: np.zeros(len(wanted)) for i in params}
        for row in sums.collect():
            totals[row["_problem"]] += np.array([math.nan if row[nm] is None else row[nm] for nm in wanted])
        out = {}
        for key in points:
            ps, total = params[numbers[key]], dict(zip(wanted, -totals[numbers[key]] / weights[key]))
            f = total["ll"] + penalty * float(np.sum(ps**2))
            g = ps * (np.array([total[f"g{i}"] for i in range(k)]) + 2.0 * penalty * ps)
            H = np.diag(g + 2.0 * penalty * ps**2)
            for i, j in pairs:
                H[i, j] += ps[i] * ps[j] * total[f"h{i}{j}"]
                H[j, i] = H[i, j]
            out[key] = (f if math.isfinite(f) else math.inf, g, H)
        return out

    return evaluate


# ---------------------------------------------------------------------------
# BG/NBD fit


def _param(name: str) -> Column:
    return F.col("_p." + name)


def _purchase_count_terms() -> _Terms:
    """The terms of BG/NBD that depend on the number of orders ``x`` only."""
    c, x = F.col, F.col("x")
    r, A, a, b = (_param(nm) for nm in ("r", "alpha", "a", "b"))
    args = {"r": r, "rx": r + x, "b": b, "bx": b + x, "ab": a + b, "abx": a + b + x}
    special = {f"_{short}_{nm}": fn(arg) for nm, arg in args.items() for short, fn in (("lg", log_gamma), ("dg", digamma), ("tg", trigamma))}
    d_ab, t_ab = c("_dg_ab") - c("_dg_abx"), c("_tg_ab") - c("_tg_abx")
    return _Terms([special], {
        "ll": c("_lg_rx") - c("_lg_r") + r * F.log(A) + c("_lg_ab") - c("_lg_abx") + c("_lg_bx") - c("_lg_b"),
        "g0": c("_dg_rx") - c("_dg_r") + F.log(A), "g1": r / A, "g2": d_ab, "g3": d_ab + c("_dg_bx") - c("_dg_b"),
        "h00": c("_tg_rx") - c("_tg_r"), "h01": F.lit(1.0) / A, "h11": -r / (A * A),
        "h22": t_ab, "h23": t_ab, "h33": t_ab + c("_tg_bx") - c("_tg_b"),
    })


def _purchase_time_terms() -> _Terms:
    """The other terms of BG/NBD: ``ln((alpha+T)^-(r+x) + [x > 0] a/(b+x-1) (alpha+t)^-(r+x))``.

    ``_rho`` is the second summand's share, the chance that the customer has left.
    """
    c, x, one, zero = F.col, F.col("x"), F.lit(1.0), F.lit(0.0)
    r, A, a, b = (_param(nm) for nm in ("r", "alpha", "a", "b"))
    pos = x > zero
    logs = {
        "_rx": r + x, "_inv_age": one / (A + c("age")), "_inv_rec": one / (A + c("tx")),
        "_log_age": F.log(A + c("age")), "_gap": F.log((A + c("age")) / (A + c("tx"))),
        # b + x - 1 is only used where x > 0, so it stays positive.
        "_inv_bx1": one / F.when(pos, b + x - one).otherwise(b),
    }
    odds = {"_odds": F.log(a * c("_inv_bx1")) + c("_rx") * c("_gap")}
    small = {"_small": F.exp(-F.abs(c("_odds")))}
    share = {"_rho": F.when(pos, F.when(c("_odds") > zero, one).otherwise(c("_small")) / (one + c("_small"))).otherwise(zero)}
    rho, gap, inv_b, inv_a = c("_rho"), c("_gap"), c("_inv_bx1"), one / a
    mixed = {
        "_q": rho * (one - rho), "_slope": c("_rx") * (c("_inv_age") - c("_inv_rec")),
        "_inv": (one - rho) * c("_inv_age") + rho * c("_inv_rec"),
    }
    q, slope = c("_q"), c("_slope")
    squares = (one - rho) * c("_inv_age") * c("_inv_age") + rho * c("_inv_rec") * c("_inv_rec")
    return _Terms([logs, odds, small, share, mixed], {
        "ll": F.when(pos, F.greatest(c("_odds"), zero) + F.log1p(c("_small"))).otherwise(zero) - c("_rx") * c("_log_age"),
        "g0": rho * gap - c("_log_age"), "g1": -c("_rx") * c("_inv"), "g2": rho * inv_a, "g3": -rho * inv_b,
        "h00": q * gap * gap, "h01": q * gap * slope - c("_inv"), "h02": q * gap * inv_a, "h03": -q * gap * inv_b,
        "h11": c("_rx") * squares + q * slope * slope, "h12": q * slope * inv_a, "h13": -q * slope * inv_b,
        "h22": (q - rho) * inv_a * inv_a, "h23": -q * inv_a * inv_b, "h33": (q + rho) * inv_b * inv_b,
    })


def _fit_partitions(df: DataFrame) -> int:
    """Every optimisation step scans the compressed table, so spread it over
    all of the cluster's cores rather than the few partitions its size alone
    would give it."""
    return max(1, df.sparkSession.sparkContext.defaultParallelism)


def _per_group(col_for_key: dict, group: str) -> Column:
    out = None
    for key, value in col_for_key.items():
        cond = F.col(group) == F.lit(key)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out


def _problem_of(usable: dict, by: str | None) -> Column:
    """The place of a row's group among those that are fitted."""
    number = F.lit(0) if by is None else _per_group({key: i for i, key in enumerate(usable)}, by)
    return number.alias("_problem")


def fit_purchase_models(
    features: DataFrame,
    *,
    by: str | None = None,
    penalizer: float = PURCHASE_PENALTY,
    frequency: str = "frequency",
    recency: str = "recency_cltv_weekly",
    age: str = "T_weekly",
    initial: Sequence[float] = (0.1, 0.1, 0.1, 0.1),
) -> dict:
    """Fit BG/NBD by penalised maximum likelihood, for the whole table (key
    None) or separately for each value of ``by``.

    Per fit, times are divided by the largest valid age and alpha is scaled
    back afterwards, so the penalty sees the scaled alpha.  A group without a
    valid customer maps to None.  All groups are fitted in the same Spark jobs.
    """
    x, t, T = F.col(frequency).cast("double"), F.col(recency).cast("double"), F.col(age).cast("double")
    keep = [F.col(by)] if by else []
    tagged = features.select(*keep, x.alias("x"), t.alias("tx"), T.alias("age"))
    valid = purchase_valid(F.col("x"), F.col("tx"), F.col("age"))
    stats = [
        F.count_if(valid).alias("n"),
        F.count_if(~valid | valid.isNull()).alias("bad"),
        F.max(F.when(valid, F.col("age"))).alias("s"),
    ]
    rows = tagged.groupBy(*keep).agg(*stats).collect() if by else [tagged.agg(*stats).first()]
    summary = {(row[by] if by else None): row for row in rows}
    usable = {key: row for key, row in summary.items() if row["n"] > 0 and (by is None or key is not None)}
    if by is None and not usable:
        raise NoValidCustomersError(
            f"no customer is valid for the purchase model; {summary[None]['bad']} rows are invalid"
        )
    if not usable:
        return {key: None for key in summary}
    scales = {key: (float(row["s"]) if row["s"] and row["s"] > 0 else 1.0) for key, row in usable.items()}
    scale = F.lit(scales[None]) if by is None else _per_group(scales, by)
    compressed = durable(
        tagged.where(valid if by is None else valid & F.col(by).isin(list(usable)))
        .groupBy(_problem_of(usable, by), "x", (F.col("tx") / scale).alias("tx"), (F.col("age") / scale).alias("age"))
        .agg(F.count(F.lit(1)).cast("double").alias("_w"))
        .repartition(_fit_partitions(features))
    ).persist()
    by_count = durable(compressed.groupBy("_problem", "x").agg(F.sum("_w").alias("_w")))
    weights = {key: float(row["n"]) for key, row in usable.items()}
    parts = [(compressed, _purchase_time_terms()), (by_count, _purchase_count_terms())]
    thetas = minimise(_likelihood(parts, ["r", "alpha", "a", "b"], penalizer, weights), {key: list(initial) for key in usable})
    compressed.unpersist()
    models = {key: None for key in summary}
    for key, theta in thetas.items():
        r, A, a, b = (float(v) for v in np.exp(theta))
        models[key] = PurchaseModel(r=r, alpha=A * scales[key], a=a, b=b, n_customers=int(usable[key]["n"]))
    return models


def fit_purchase_model(features: DataFrame, **kwargs) -> PurchaseModel:
    """Fit BG/NBD over every valid customer; fails when there is none."""
    return fit_purchase_models(features, by=None, **kwargs)[None]


# ---------------------------------------------------------------------------
# Gamma-Gamma fit


def _spend_count_terms() -> _Terms:
    """The terms of Gamma-Gamma that need only the number of orders ``x`` and the
    mean logarithm ``log_m`` of its customers' order values."""
    c, x, one = F.col, F.col("x"), F.lit(1.0)
    p, q, v = (_param(nm) for nm in ("p", "q", "v"))
    px = p * x
    args = {"q": q, "px": px, "pxq": px + q}
    special = {f"_{short}_{nm}": fn(arg) for nm, arg in args.items() for short, fn in (("lg", log_gamma), ("dg", digamma), ("tg", trigamma))}
    return _Terms([special], {
        "ll": c("_lg_pxq") - c("_lg_px") - c("_lg_q") + q * F.log(v) + px * F.log(x) + (px - one) * c("log_m"),
        "g0": x * (c("_dg_pxq") - c("_dg_px") + F.log(x) + c("log_m")), "g1": c("_dg_pxq") - c("_dg_q") + F.log(v), "g2": q / v,
        "h00": x * x * (c("_tg_pxq") - c("_tg_px")), "h01": x * c("_tg_pxq"), "h11": c("_tg_pxq") - c("_tg_q"),
        "h12": one / v, "h22": -q / (v * v),
    })


def _spend_value_terms() -> _Terms:
    """The other term of Gamma-Gamma: ``-(p x + q) ln(x m + v)``."""
    c, x = F.col, F.col("x")
    p, q, v = (_param(nm) for nm in ("p", "q", "v"))
    shared = {"_pxq": p * x + q, "_log": F.log(x * c("m") + v), "_inv": F.lit(1.0) / (x * c("m") + v)}
    return _Terms([shared], {
        "ll": -c("_pxq") * c("_log"), "g0": -x * c("_log"), "g1": -c("_log"), "g2": -c("_pxq") * c("_inv"),
        "h02": -x * c("_inv"), "h12": -c("_inv"), "h22": c("_pxq") * c("_inv") * c("_inv"),
    })


def fit_spend_models(
    features: DataFrame,
    *,
    by: str | None = None,
    penalizer: float = SPEND_PENALTY,
    frequency: str = "frequency",
    monetary: str = "monetary_cltv_avg",
    money_unit: float = 1.0,
    initial: Sequence[float] = (0.1, 0.1, 0.1),
) -> dict:
    """Fit Gamma-Gamma by penalised maximum likelihood over customers with
    x > 0 and m > 0, for the whole table or per value of ``by``.
    ``money_unit`` divides spend before fitting (and scales v back); the
    default leaves money as it is."""
    x, m = F.col(frequency).cast("double"), F.col(monetary).cast("double")
    keep = [F.col(by)] if by else []
    tagged = features.select(*keep, x.alias("x"), (m / F.lit(float(money_unit))).alias("m"))
    valid = spend_valid(F.col("x"), F.col("m"))
    stats = [F.count_if(valid).alias("n"), F.count_if(~valid | valid.isNull()).alias("bad")]
    rows = tagged.groupBy(*keep).agg(*stats).collect() if by else [tagged.agg(*stats).first()]
    summary = {(row[by] if by else None): row for row in rows}
    usable = {key: row for key, row in summary.items() if row["n"] > 0 and (by is None or key is not None)}
    if by is None and not usable:
        raise NoValidCustomersError(
            f"no customer is valid for the spend model; {summary[None]['bad']} rows are invalid"
        )
    if not usable:
        return {key: None for key in summary}
    compressed = durable(
        tagged.where(valid if by is None else valid & F.col(by).isin(list(usable)))
        .groupBy(_problem_of(usable, by), "x", "m")
        .agg(F.count(F.lit(1)).cast("double").alias("_w"))
        .repartition(_fit_partitions(features))
    ).persist()
    log_m = (F.sum(F.col("_w") * F.log("m")) / F.sum("_w")).alias("log_m")
    by_count = durable(compressed.groupBy("_problem", "x").agg(F.sum("_w").alias("_w"), log_m))
    weights = {key: float(row["n"]) for key, row in usable.items()}
    parts = [(compressed, _spend_value_terms()), (by_count, _spend_count_terms())]
    thetas = minimise(_likelihood(parts, ["p", "q", "v"], penalizer, weights), {key: list(initial) for key in usable})
    compressed.unpersist()
    models = {key: None for key in summary}
    for key, theta in thetas.items():
        p, q, v = (float(val) for val in np.exp(theta))
        models[key] = SpendModel(p=p, q=q, v=v * money_unit, n_customers=int(usable[key]["n"]))
    return models


def fit_spend_model(features: DataFrame, **kwargs) -> SpendModel:
    """Fit Gamma-Gamma over every valid customer; fails when there is none."""
    return fit_spend_models(features, by=None, **kwargs)[None]


# ---------------------------------------------------------------------------
# Scoring columns


def probability_alive(model: PurchaseModel, x: Column, t: Column, T: Column) -> Column:
    """P(customer still active at the end of the observation window)."""
    x, t, T = x.cast("double"), t.cast("double"), T.cast("double")
    r, al, a, b = model.r, model.alpha, model.a, model.b
    log_odds = (
        F.lit(math.log(a)) - F.log(F.lit(b - 1.0) + x)
        + (F.lit(r) + x) * (F.log(F.lit(al) + T) - F.log(F.lit(al) + t))
    )
    alive = F.when(x > F.lit(0.0), F.lit(1.0) / (F.lit(1.0) + F.exp(log_odds))).otherwise(F.lit(1.0))
    return F.when(purchase_valid(x, t, T), alive)


#: Above this z the series needs so many terms that the integral is the shorter way.
SLOW_SERIES = 0.95


def _series_tail(z: np.ndarray, c: np.ndarray, A1: float, B1: float, growth: float) -> np.ndarray:
    """The hypergeometric tail, each row's terms down to 1e-18."""
    need = np.ceil(45.0 * growth / -np.log(z)) + math.ceil(abs(A1) + abs(B1)) + 10
    order = np.argsort(-need)
    z, c, need = z[order], c[order], need[order]
    term, total = A1 * z / c, np.zeros(len(z))
    for k in range(1, int(need[0]) + 1 if len(need) else 0):
        n = np.searchsorted(-need, -k, side="right")  # rows that still need terms come first
        total[:n] += term[:n]
        term[:n] *= z[:n] * ((A1 + k) * (B1 + k) / (k + 1)) / (c[:n] + k)
    out = np.empty(len(z))
    out[order] = total
    return out


def _purchases_by_series(model: PurchaseModel, x: np.ndarray, aT: np.ndarray, h: float) -> np.ndarray:
    """Uses the Euler transform of the hypergeometric term,
    ``(1-z)^(r+x) 2F1(r+x, b+x; c; z) = (1-z)^(a-1) 2F1(a+b-1-r, a-1; c; z)``,
    and divides ``a - 1`` out of ``1 - (1-z)^(a-1) 2F1(...)`` analytically, so
    the value is finite for any x and continuous through a = 1."""
    r, a, b = model.r, model.a, model.b
    A1, B1 = a + b - 1.0 - r, a - 1.0
    c = a + b - 1.0 + x
    L = -np.log1p(h / aT)  # ln(1 - z)
    g1 = -L if B1 == 0.0 else -np.expm1(B1 * L) / B1
    return c * (g1 - np.exp(B1 * L) * _series_tail(h / (aT + h), c, A1, B1, 1.0 + max(0.0, a - r) / 4.0))


def _purchases_by_integral(model: PurchaseModel, x: np.ndarray, aT: np.ndarray, h: float) -> np.ndarray:
    """An integral over p, the chance of leaving after a purchase, whose distribution
    is Beta(a, b + x):

    ``E[(1 - (1 + p h / (alpha + T))^-(r + x)) / p]``

    Summed by the double exponential rule, ``p = 1 / (1 + exp(-pi sinh(s)))``, with
    a number of steps that depends on the model only.
    """
    r, a, b = model.r, model.a, model.b
    counts, place = np.unique(x, return_inverse=True)
    log_beta = np.array([math.lgamma(a) + math.lgamma(b + n) - math.lgamma(a + b + n) for n in counts.tolist()])[place]
    steps = 32
    low = math.ceil(steps * math.asinh((60.0 + math.log1p(h / model.alpha)) / (math.pi * a)))
    high = math.ceil(steps * math.asinh(60.0 / (math.pi * b)))
    total = np.zeros(len(x))
    for s in np.arange(-low, high + 1) / steps:
        logit = math.pi * math.sinh(s)
        log_p = min(logit, 0.0) - math.log1p(math.exp(-abs(logit)))
        p = max(math.exp(log_p), 1e-200)
        purchases = -np.expm1(-(r + x) * np.log1p(p * h / aT)) / p
        total += purchases * np.exp(a * log_p + (b + x) * (log_p - logit) - log_beta) * (math.pi / steps * math.cosh(s))
    return total


def _purchases_if_alive(model: PurchaseModel, x: np.ndarray, T: np.ndarray, horizons: Sequence[float]) -> np.ndarray:
    """Expected purchases of active customers: one row per customer, one column per horizon."""
    out = np.full((len(x), len(horizons)), np.nan)
    usable = np.flatnonzero((x >= 0) & (T >= 0) & np.isfinite(x) & np.isfinite(T))
    x, aT = x[usable], model.alpha + T[usable]
    for j, h in enumerate(horizons):
        if h == 0.0:
            out[usable, j] = 0.0
            continue
        slow = h / (aT + h) > SLOW_SERIES
        for chosen, way in ((~slow, _purchases_by_series), (slow, _purchases_by_integral)):
            if chosen.any():
                out[usable[chosen], j] = way(model, x[chosen], aT[chosen], h)
    return out


def expected_purchases_at(model: PurchaseModel, x: Column, t: Column, T: Column, horizons: Sequence[float]) -> list[Column]:
    """Expected number of purchases in the next so many periods, for each horizon."""
    x, t, T = x.cast("double"), t.cast("double"), T.cast("double")
    horizons = [float(h) for h in horizons]

    @F.arrow_udf("array<double>")
    def if_alive(x: pa.Array, T: pa.Array) -> pa.Array:
        found = _purchases_if_alive(model, *(v.to_numpy(zero_copy_only=False) for v in (x, T)), horizons)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(horizons), found.ravel())

    purchases, alive = if_alive(x, T), probability_alive(model, x, t, T)
    return [F.when(purchase_valid(x, t, T), alive * purchases[i]) for i in range(len(horizons))]


def expected_purchases(model: PurchaseModel, x: Column, t: Column, T: Column, horizon: float) -> Column:
    """Expected number of purchases in the next ``horizon`` periods."""
    return expected_purchases_at(model, x, t, T, [horizon])[0]


def expected_order_value(model: SpendModel, x: Column, m: Column) -> Column:
    """Expected average order value: p(v + x m) / (p x + q - 1)."""
    x, m = x.cast("double"), m.cast("double")
    p, q, v = model.p, model.q, model.v
    value = F.try_divide(F.lit(p) * (F.lit(v) + x * m), F.lit(p) * x + F.lit(q - 1.0))
    return F.when(spend_valid(x, m), value)


def lifetime_value(
    purchase: PurchaseModel,
    spend: SpendModel,
    x: Column,
    t: Column,
    T: Column,
    m: Column,
    *,
    months: int = 6,
    unit: str = "W",
    discount_rate: float = 0.01,
) -> Column:
    """Discounted expected revenue over the next ``months`` months."""
    f = PERIODS_PER_MONTH[unit]
    value = expected_order_value(spend, x, m)
    total = F.lit(0.0)
    previous = F.lit(0.0)
    for i, current in enumerate(expected_purchases_at(purchase, x, t, T, [i * f for i in range(1, months + 1)]), start=1):
        total = total + (current - previous) / F.lit((1.0 + discount_rate) ** i)
        previous = current
    return value * total
