"""Mixing a corpus so that its expected tokens by domain match targets.

Documents belong to domains by degrees: a classifier fitted on labelled documents gives each one a probability for
every domain. Projected gradient descent then finds a rate for each document, how often it is expected in the mixture.
Steps are scaled by how much the domains' totals react to a change of rates, so that rare domains get there as soon as
common ones.
"""

from __future__ import annotations

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketflow.llm.importance import fit_models, with_kind_probabilities
from marketflow.llm.rows import fresh, with_arrays


#: Descent ends where a step lowers the squared error by a smaller part than this.
LEAST_FALL = 1e-4


def _rates(tokens: np.ndarray, shares: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Rates after projected gradient steps; each step holds what the domains' errors take from a document of that domain."""
    rate = np.ones(len(tokens))
    for step in steps:
        rate = np.maximum(0.0, rate - shares @ step)
    return rate


def mix(
    docs: DataFrame, labels: DataFrame, targets: dict[str, float], tolerance: float = 1e-3,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Add `rate`, a nonnegative expected number of copies, and `n_tokens` to all columns of docs.

    labels (id, `kind`) names the domain of some documents. With the rates as weights, each domain's expected share of
    all tokens comes to its target; the corpus keeps its total length. Tokens are words separated by white space. Domains without a target have target 0, and a target
    whose domain nobody has is shared among the others. Empty texts have rate 1. Columns of docs named like the new ones stay, and the new ones get an underscore behind.

    The squared error of the domain totals is a function of one number for each domain, so a step needs one pass that
    adds up a few numbers, and a document's rate follows from the short list of steps. No rate is ever gathered. Steps
    go on until each domain's share is within `tolerance` of its target. If the error stops falling before, as where no
    documents belong clearly enough to a domain, a warning names the domains that miss their targets.
    """
    models = fit_models(docs, labels, min(targets), id_column=id_column, text_column=text_column)
    rate, count = fresh("rate", docs.columns), fresh("n_tokens", docs.columns)
    narrow = with_kind_probabilities(docs.select(text_column), models, "shares", "n_tokens", text_column).select("shares", "n_tokens").checkpoint()
    domains = models.kinds

    def totals(steps: np.ndarray) -> np.ndarray:
        """Expected tokens by domain, and how much they react to a change of the rates above 0 by domain."""
        def add(batches):
            total = np.zeros((len(domains), len(domains) + 1))
            for batch in batches:
                n = batch.column("n_tokens").to_numpy().astype(float)
                shares = np.array(batch.column("shares").flatten()).reshape(-1, len(domains))
                now = _rates(n, shares, steps)
                total[:, 0] += (now * n) @ shares
                total[:, 1:] += (shares * (n * (now > 0))[:, None]).T @ shares
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "value"])

        rows = narrow.mapInArrow(add, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
        out = np.zeros(len(domains) * (len(domains) + 1))
        for place, value in rows:
            out[place] = value
        return out.reshape(len(domains), -1)

    steps = np.zeros((0, len(domains)))
    now = totals(steps)
    length = now[:, 0].sum()
    wanted = np.array([targets.get(d, 0.0) if now[i, 0] > 0 else 0.0 for i, d in enumerate(domains)])
    wanted = wanted / wanted.sum() * length if wanted.sum() > 0 else now[:, 0]
    # the reaction of all rates gives steps that never raise this error; that of the rates above 0 gives longer ones
    safe = np.linalg.pinv(now[:, 1:], rcond=1e-12, hermitian=True)
    error = lambda found: (found[:, 0] - wanted) @ safe @ (found[:, 0] - wanted)
    while np.abs(now[:, 0] - wanted).max() > tolerance * max(length, 1):
        for scale in (np.linalg.pinv(now[:, 1:], rcond=1e-12, hermitian=True), safe):
            tried = np.vstack([steps, scale @ (now[:, 0] - wanted)])
            then = totals(tried)
            if falls := error(then) < (1 - LEAST_FALL) * error(now):
                break
        if not falls:
            missed = [f"{d} {x / length:.4f} instead of {y / length:.4f}" for d, x, y in zip(domains, now[:, 0], wanted) if abs(x - y) > tolerance * length]
            warnings.warn(f"shares of tokens that miss their targets: {', '.join(missed)}", RuntimeWarning, stacklevel=2)
            break
        steps, now = tried, then

    def work(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        n = batch.column(count).to_numpy()
        shares = np.array(batch.column("_shares").flatten()).reshape(-1, len(domains))
        return {rate: pa.array(np.where(n > 0, _rates(n, shares, steps), 1.0))}

    return with_arrays(with_kind_probabilities(docs, models, "_shares", count, text_column), work, f"`{rate}` double", drop=("_shares",))
