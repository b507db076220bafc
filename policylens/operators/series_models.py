"""Models fitted to one series at a time: calm and turbulent spells, conditional volatility,
drifting exposure and seasonal patterns.

``per_series`` hands each series to a task of its own, in order; series are dealt out by
their key, the way the price windows before them are.  A series has at most one row per
calendar day or month, so what a task holds doesn't grow with the number of series.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest returns in a spell of one volatility, and the least variance told apart from none.
MIN_SPELL = 20
VARIANCE_FLOOR = 1e-4
#: Weight of a change of the exposure from one row to the next.
STIFFNESS = 10_000.0
#: Greatest persistence of conditional variance.
PERSISTENCE = 0.999
#: Months of a local trend line, fewest months of a decomposed run, and rounds of reweighting.
TREND_MONTHS = 21
MIN_RUN = 24
REWEIGHTINGS = 16


def per_series(rows: DataFrame, key: str, time: str, columns: list[str], schema: str, fit: Callable[..., dict[str, np.ndarray] | None]) -> DataFrame:
    """Apply ``fit`` to the ``columns`` (as arrays ordered by ``time``) of every series.

    ``fit`` returns the columns of ``schema``, all but the key; None gives no rows.  An array
    of times that ``fit`` returns must be positions in the series."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by(time)
        found = fit(*(table.column(c).to_numpy(zero_copy_only=False) for c in columns))
        n = len(next(iter(found.values()))) if found else 0
        out = {key: table.column(key).slice(0, 1).take(pa.array(np.zeros(n, np.int64)))}
        for name in names[1:]:
            values = pa.array([]) if not found else pa.array(found[name], from_pandas=True)
            out[name] = table.column(time).take(values) if found and name.endswith("_date") else values
        return pa.table({name: out[name] for name in names}).cast(target)

    target = pa.schema([(part.split()[0], {"bigint": pa.int64(), "int": pa.int32(), "date": pa.date32(), "double": pa.float64(), "string": pa.string()}[part.split()[1]])
                        for part in schema.split(", ")])
    return rows.select(key, time, *[c for c in columns if c != time]).groupBy(key).applyInArrow(run, schema)


def spells(returns: np.ndarray) -> np.ndarray:
    """Starts of the spells of one volatility: the cut into segments with the least total of
    m ln(mean square) + 3 ln(n), by dynamic programming over all possible last cuts.

    A start is given up for good once a later one is better whatever follows.  That holds
    as long as no segment is calmer than the floor; else all starts stay."""
    n = len(returns)
    if n < 2 * MIN_SPELL:
        return np.zeros(1, np.int64)
    sums = np.concatenate([[0], np.cumsum(np.square(returns, dtype=np.longdouble))])
    calmest = min(((sums[k:] - sums[:-k]).min() / k for k in range(MIN_SPELL, 2 * MIN_SPELL)))
    penalty = 3 * np.log(n)
    best, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    best[0] = 0.0
    useful_until = np.full(n + 1, n)
    starts = np.zeros(0, np.int64)
    for t in range(MIN_SPELL, n + 1):
        starts = np.append(starts[useful_until[starts] >= t], t - MIN_SPELL)
        length = t - starts
        total = best[starts] + length * np.log(np.maximum(((sums[t] - sums[starts]) / length).astype(float), VARIANCE_FLOOR))
        k = int(total.argmin())
        best[t], cut[t] = total[k] + penalty, starts[k]
        if calmest > VARIANCE_FLOOR:
            worse = starts[total >= best[t]]
            useful_until[worse] = np.minimum(useful_until[worse], t + MIN_SPELL - 1)
    found = [n]
    while found[-1]:
        found.append(int(cut[found[-1]]))
    return np.array(found[:0:-1])


def volatility_spells(returns: DataFrame) -> DataFrame:
    """Spells of lasting volatility of every security, from its known daily returns."""
    def fit(values: np.ndarray) -> dict[str, np.ndarray]:
        starts = spells(values)
        ends = np.append(starts[1:], len(values))
        return {"segment_no": np.arange(1, len(starts) + 1), "first_date": starts, "last_date": ends - 1, "n_returns": ends - starts,
                "volatility": np.sqrt([np.mean(np.square(values[a:b])) for a, b in zip(starts, ends, strict=True)])}

    return per_series(returns.where("daily_return IS NOT NULL"), "security_id", "trade_date", ["daily_return"],
                      "security_id bigint, segment_no int, first_date date, last_date date, n_returns bigint, volatility double", fit)


def recursion(values: np.ndarray, decay: np.ndarray) -> np.ndarray:
    """Running sums down the rows of ``values``, each column fading by its own ``decay`` a row.

    All blocks of rows are added up side by side; then each takes over the sum before it."""
    n, columns = values.shape
    size = int(np.sqrt(n)) + 1
    blocks = -(-n // size)
    padded = np.zeros((blocks * size, columns), values.dtype)
    padded[:n] = values
    # Rows at the same place of their blocks lie side by side in memory.
    sums = np.ascontiguousarray(padded.reshape(blocks, size, columns).transpose(1, 0, 2))
    each = np.tile(decay, (blocks, 1))
    for row in range(1, size):
        sums[row] += each * sums[row - 1]
    faded = decay ** np.arange(1, size + 1, dtype=values.dtype)[:, None]
    for block in range(1, blocks):
        sums[-1, block] += faded[-1] * sums[-1, block - 1]
    sums[:-1, 1:] += faded[:-1, None] * sums[-1, :-1]
    return sums.transpose(1, 0, 2).reshape(-1, columns)[:n]


def conditional_variance(squares: np.ndarray, omega: np.ndarray, alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Variance of every row and of the row after the last, one column for each set of parameters."""
    given = np.empty((len(squares) + 1, len(omega)), squares.dtype)
    given[0] = squares.mean()
    given[1:] = omega + alpha * squares[:, None]
    return recursion(given, beta.astype(squares.dtype))


def log_likelihood(squares: np.ndarray, h: np.ndarray) -> np.ndarray:
    # One logarithm for every four variances: logarithms take longest.
    fours = len(h) // 4
    logs = np.log(h[:fours] * h[fours:2 * fours] * h[2 * fours:3 * fours] * h[3 * fours:4 * fours]).sum(0) + np.log(h[4 * fours:]).sum(0)
    return -0.5 * (len(squares) * np.log(2 * np.pi) + logs + (squares[:, None] / h).sum(0))


def likelihoods(squares: np.ndarray, points: np.ndarray) -> np.ndarray:
    return log_likelihood(squares, conditional_variance(squares, *parameters(points))[:-1])


def slopes(squares: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log likelihood of every point, its gradient, and the expected information."""
    omega, alpha, beta = parameters(points)
    h = conditional_variance(squares, omega, alpha, beta)[:-1]
    given = np.zeros((3, *h.shape))
    given[0, 1:], given[1, 1:], given[2, 1:] = 1.0, squares[:-1, None], h[:-1]
    by_omega, by_alpha, by_beta = recursion(given.transpose(1, 0, 2).reshape(len(h), -1), np.tile(beta, 3)).reshape(len(h), 3, -1).transpose(1, 0, 2)
    rest, share = np.exp(points[:, 1]), points[:, 2]
    change = np.stack([omega * by_omega, omega * by_omega - rest * (share * by_alpha + (1 - share) * by_beta), (1 - rest) * (by_alpha - by_beta)]) / h
    gradient = 0.5 * np.einsum("itp,tp->pi", change, squares[:, None] / h - 1)
    return log_likelihood(squares, h), gradient, 0.5 * np.einsum("itp,jtp->pij", change, change)


def parameters(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """omega, alpha and beta of points given as the logarithm of the long-run variance, the
    logarithm of 1 - persistence, and alpha's share of the persistence."""
    persistence = np.minimum(-np.expm1(points[:, 1]), PERSISTENCE)
    alpha = persistence * points[:, 2]
    return np.exp(points[:, 0]) * (1 - persistence), alpha, persistence - alpha


def ascend(squares: np.ndarray, points: np.ndarray, low: np.ndarray, high: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Move all ``points`` uphill within their bounds by damped scoring steps; their values and places."""
    value, gradient, information = slopes(squares, points)
    damping = np.full(len(points), 0.01)
    for _ in range(steps):
        # A parameter at a bound stays there while the likelihood rises beyond it.
        free = ~(((points <= low) & (gradient < 0)) | ((points >= high) & (gradient > 0)))
        system = information * (free[:, :, None] & free[:, None, :])
        diagonal = np.einsum("pii->pi", system)
        diagonal += damping[:, None] * diagonal + 1e-6 + ~free
        step = np.linalg.solve(system, (gradient * free)[:, :, None])[:, :, 0]
        if ((step * gradient * free).sum(1) < 1e-4).all():
            break
        tried = np.clip(points + np.clip(step, -2, 2), low, high)
        found = slopes(squares, tried)
        better = found[0] > value
        damping = np.where(better, damping / 5, damping * 8)
        points = np.where(better[:, None], tried, points)
        value, gradient = np.where(better, found[0], value), np.where(better[:, None], found[1], gradient)
        information = np.where(better[:, None, None], found[2], information)
    return value, points


def fit_conditional_variance(squares: np.ndarray) -> np.ndarray:
    """The most likely point.  A coarse grid over the whole range gives several starts, which
    climb by the slope of the likelihood; a small grid around the best one ends the search."""
    mean = squares.mean()
    squares = squares / mean
    least = np.log(1 - PERSISTENCE)
    low, high = np.array([-12, least, 0.0]), np.array([7, 0.0, 1.0])
    axes = [np.array([-8, -4, -2, -1, -0.5, 0, 0.5, 1, 2, 4]), np.linspace(least, 0, 9), np.array([0, 0.03, 0.08, 0.15, 0.3, 0.5, 0.75, 1])]
    coarse = np.stack([a.ravel() for a in np.meshgrid(*axes, indexing="ij")], axis=1)
    # Single precision is enough to rank the grid.
    values = np.concatenate([likelihoods(squares.astype(np.float32), part) for part in np.array_split(coarse.astype(np.float32), 12)])
    starts: list[np.ndarray] = []
    for k in np.argsort(-values):
        if all(np.abs((coarse[k] - s) / (high - low)).max() > 0.12 for s in starts):
            starts.append(coarse[k])
        if len(starts) == 10:
            break

    # Several tops can be almost equally high: each that might be the highest is followed up.
    value, points = ascend(squares, np.array(starts), low, high, 8)
    order = np.argsort(-value)
    close = [points[k] for i, k in enumerate(order) if value[k] > value[order[0]] - 3
             and all(np.abs((points[k] - points[other]) / (high - low)).max() > 0.02 for other in order[:i])]
    value, points = ascend(squares, np.array(close), low, high, 40)
    point = points[value.argmax()]

    around = np.stack([a.ravel() for a in np.meshgrid(*[[-1.0, 0.0, 1.0]] * 3, indexing="ij")], axis=1)
    reach = 0.02
    while reach > 1e-3:
        near = np.clip(point + around * (reach * np.array([1.0, 0.9, 0.15])), low, high)
        found = likelihoods(squares, near)
        k = int(found.argmax())
        if found[k] > found[13] + 1e-4:
            point = near[k]
        else:
            reach = reach / 4
    return point + np.array([np.log(mean), 0, 0])


def volatility_forecasts(returns: DataFrame, min_returns: int = 250) -> DataFrame:
    """GARCH(1,1) of every security's daily returns by maximum likelihood, and the volatility
    it expects for the row after the last.  Securities with fewer than ``min_returns`` known
    returns, or with equal ones only, are left out."""
    def fit(values: np.ndarray) -> dict[str, np.ndarray] | None:
        if len(values) < min_returns or values.min() == values.max():
            return None
        squares = np.square(values - values.mean())
        point = fit_conditional_variance(squares)[None]
        omega, alpha, beta = parameters(point)
        h = conditional_variance(squares, omega, alpha, beta)[:, 0]
        return {"n": np.array([len(values)]), "last_date": np.array([len(values) - 1]), "omega": omega, "alpha": alpha, "beta": beta,
                "log_likelihood": likelihoods(squares, point), "next_volatility": np.sqrt(h[-1:])}

    # Fitting takes far longer than reading: deal the securities out to all tasks, however few bytes they have.
    known = returns.where("daily_return IS NOT NULL").select("security_id", "trade_date", "daily_return")
    spread = known.repartition(int(known.sparkSession.conf.get("spark.sql.shuffle.partitions")), "security_id")
    return per_series(spread, "security_id", "trade_date", ["daily_return"],
                      "security_id bigint, n bigint, last_date date, omega double, alpha double, beta double, log_likelihood double, next_volatility double", fit)


def exposure_so_far(y: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight and weighted exposure on every row, from that row and those before it."""
    weights, sums = np.zeros(len(x)), np.zeros(len(x))
    weight = total = 0.0
    for t, (xx, xy) in enumerate(zip((x * x).tolist(), (x * y).tolist(), strict=True)):
        kept = STIFFNESS / (STIFFNESS + weight)
        weights[t], sums[t] = weight, total = weight * kept + xx, total * kept + xy
    return weights, sums


def drifting_betas(paired: DataFrame) -> DataFrame:
    """Exposure of every security to its benchmark on each row: ``beta_known`` from the rows
    up to it (a Kalman filter), ``beta_hindsight`` from all rows (its smoother)."""
    def ratio(total: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return np.divide(total, weight, out=np.full(len(total), np.nan), where=weight > 0)

    def fit(y: np.ndarray, x: np.ndarray) -> dict[str, np.ndarray]:
        weight, total = exposure_so_far(y, x)
        later_weight, later_total = (v[::-1] for v in exposure_so_far(y[::-1], x[::-1]))
        # The rows after a row reach it weakened by the one step in between.
        kept = STIFFNESS / (STIFFNESS + later_weight[1:])
        all_weight, all_total = weight.copy(), total.copy()
        all_weight[:-1] += later_weight[1:] * kept
        all_total[:-1] += later_total[1:] * kept
        return {"trade_date": np.arange(len(x)), "beta_known": ratio(total, weight), "beta_hindsight": ratio(all_total, all_weight)}

    return per_series(paired, "security_id", "trade_date", ["daily_return", "benchmark_return"],
                      "security_id bigint, trade_date date, beta_known double, beta_hindsight double", fit)


def trend_weights(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of ``n`` months: its window of months, their distances from it, and weights."""
    first = np.clip(np.arange(n) - TREND_MONTHS // 2, 0, n - TREND_MONTHS)
    window = first[:, None] + np.arange(TREND_MONTHS)
    away = (window - np.arange(n)[:, None]).astype(float)
    far = np.abs(away).max(1, keepdims=True)
    return window, away, (1 - (np.abs(away) / far) ** 3) ** 3


def decompose(y: np.ndarray, month: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trend, season and remainder of an unbroken run of months, by local lines and means
    per month of the year, with months far from both counting less and less."""
    window, away, near = trend_weights(len(y))
    trend, weight = np.zeros(len(y)), np.ones(len(y))
    for _ in range(REWEIGHTINGS):
        total = np.bincount(month, weight, 12)
        plain = np.bincount(month, y - trend, 12) / np.bincount(month, minlength=12)
        season = np.where(total > 0, np.bincount(month, weight * (y - trend), 12) / np.where(total > 0, total, 1), plain)
        season = (season - season.mean())[month]
        w, value = near * weight[window], (y - season)[window]
        w = np.where(w.any(1, keepdims=True), w, near)
        s0, s1, s2 = w.sum(1), (w * away).sum(1), (w * away * away).sum(1)
        t0, t1 = (w * value).sum(1), (w * away * value).sum(1)
        spread = s0 * s2 - s1 * s1
        # One month with weight gives its value; a line needs two.
        trend = np.where(spread > 1e-12 * s0 * s2, (s2 * t0 - s1 * t1) / np.where(spread > 0, spread, 1), t0 / s0)
        remainder = y - trend - season
        reach = 6 * np.median(np.abs(remainder))
        weight = np.ones(len(y)) if reach < 1e-9 else np.where(np.abs(remainder) < reach, (1 - (remainder / reach) ** 2) ** 2, 0.0)
    return trend, season, remainder


def seasonal_parts(monthly: DataFrame) -> DataFrame:
    """Trend, season and remainder of every security's mean monthly price; their product is
    the price.  Runs of fewer than 24 months without a gap keep their rows, with nulls."""
    def fit(price: np.ndarray, month: np.ndarray) -> dict[str, np.ndarray]:
        parts = np.full((3, len(price)), np.nan)
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(month) != 1) + 1, [len(month)]])
        for a, b in zip(bounds, bounds[1:], strict=False):
            if b - a >= MIN_RUN:
                parts[:, a:b] = np.exp(decompose(np.log(price[a:b]), month[a:b] % 12))
        return {"month": month, "avg_close": price, "trend": parts[0], "season": parts[1], "remainder": parts[2]}

    number = F.substring("year_month", 1, 4).cast("int") * 12 + F.substring("year_month", 5, 2).cast("int") - 1
    found = per_series(monthly.select("security_id", "avg_close", number.alias("month")), "security_id", "month", ["avg_close", "month"],
                       "security_id bigint, month int, avg_close double, trend double, season double, remainder double", fit)
    year_month = F.format_string("%04d%02d", F.expr("month div 12").cast("int"), F.col("month") % 12 + 1)
    return found.select("security_id", year_month.alias("year_month"), "avg_close", "trend", "season", "remainder")
