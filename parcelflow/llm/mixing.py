"""Mixing documents to target domain weights when their domains are known only by probability."""

from __future__ import annotations

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.common import hint_small, row_key, saved
from parcelflow.llm.sharding import word_count
from parcelflow.llm.text_statistics import byte_shares

#: Token shares of the languages in a mix that is a little more even than the usual web crawl.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.17, "fr": 0.16, "es": 0.12}


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_softmax(x: np.ndarray, y: np.ndarray, classes: int, steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Multinomial logistic regression by Adam; the last row of the result holds the biases."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(float)
    weights = np.zeros((x.shape[1], classes))
    if not len(x):
        return weights
    mean, square, truth = np.zeros_like(weights), np.zeros_like(weights), np.eye(classes)[y]
    for t in range(1, steps + 1):
        slope = x.T @ (softmax(x @ weights) - truth) / len(x) + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)
    return weights


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], domain_col: str = "lang", max_labelled: int = 20_000,
                id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Learn domains from the documents that ``labelled`` lists, at most ``max_labelled`` of them.

    The ids with the smallest hashes are taken.  Rows whose domain is null or
    not one of ``domains`` teach nothing; without any, all domains stay equally likely.
    """
    ids = (labelled.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
           .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    shares = F.arrow_udf(lambda text: pa.array(list(byte_shares(text)), pa.list_(pa.float32())), "array<float>")
    sample = (docs.where(F.col(domain_col).isin(domains))
              .select(F.col(id_col).alias("id"), F.col(domain_col).alias("domain"), F.col(text_col).alias("text"))
              .join(F.broadcast(ids), "id").select("id", "domain", shares("text").alias("x")).limit(max_labelled).toPandas())
    sample = sample.sort_values(["id", "domain"], ignore_index=True)
    x = np.stack(sample["x"].to_numpy()) if len(sample) else np.zeros((0, 256))
    return fit_softmax(x, sample["domain"].map(domains.index).to_numpy(dtype=int), len(domains))


def memberships(weights: np.ndarray, text: Column) -> Column:
    """Each domain's probability for a text, in the order the model was fitted with."""
    def predict(texts):
        x = byte_shares(texts)
        return pa.array(list(softmax(x @ weights[:-1] + weights[-1])), pa.list_(pa.float64()))
    return F.arrow_udf(predict, "array<double>")(text)


def projected_rates(member: np.ndarray, steps: list[tuple[np.ndarray, float]], least_rate: float) -> np.ndarray:
    """The rates of documents after some steps, each given by a pull per domain and a momentum.

    A step moves every rate along the gradient and back to at least ``least_rate``.
    """
    ahead = rates = np.full(len(member), max(1.0, least_rate))
    for pull, momentum in steps:
        moved = np.maximum(ahead + member @ pull, least_rate)
        ahead, rates = np.maximum(moved + momentum * (moved - rates), least_rate), moved
    return ahead


def _rate(steps: list[tuple[np.ndarray, float]], least_rate: float, domains: int) -> Column:
    def rates(member: pa.Array) -> pa.Array:
        return pa.array(projected_rates(member.flatten().to_numpy(zero_copy_only=False).reshape(-1, domains), steps, least_rate))
    return F.arrow_udf(rates, "double")("member")


def fit_rates(measured: DataFrame, weights: list[float], least_rate: float = 0.0, total: float | None = None,
              steps: int = 150, tolerance: float = 1e-4, least_share: float = 1e-3) -> tuple[Column, np.ndarray, np.ndarray]:
    """Document rates whose expected domain token totals match ``weights``: (rate, totals, targets).

    ``measured`` has the columns ``tokens`` and ``member``, without nulls.  The rates, one per document
    and at least ``least_rate``, minimise the squared distance of the domain totals from
    their targets by accelerated projected-gradient steps, beginning at 1.  Distances are scaled by the
    inverse of the domains' overlap, so that steps of length 1 suit scarce and common domains alike.
    A document's gradient depends on its memberships and on one number per domain only.  The driver
    keeps these numbers, and tasks replay the steps from them: no state is stored
    that could be lost, and each step is one aggregation over all documents.

    Without ``total``, the mix is 2% above the smallest that needs no rate under ``least_rate``, or as many
    tokens as there are if that is 0; documents of mixed domains may need a larger one, so it
    grows if the targets are out of reach.
    A domain is absent, and has the target 0, if the documents that are more
    likely than not in it hold less than ``least_share`` of all tokens: its
    target would be met by repeating a few misjudged documents.  The others share its
    weight.  If no step meets the targets, the totals nearest to them are returned.
    """
    domains, tokens = range(len(weights)), F.col("tokens")
    member = [F.col("member")[d] for d in domains]

    def sums(columns: list[Column]) -> np.ndarray:
        return np.array(measured.agg(*(F.coalesce(F.sum(c), F.lit(0.0)).alias(f"s{i}") for i, c in enumerate(columns))).first(), dtype=float)

    pairs = [(d, e) for d in domains for e in domains if d <= e]
    found = sums([tokens * m for m in member] + [F.when(m > 0.5, tokens) for m in member] + [tokens * member[d] * member[e] for d, e in pairs])
    present, sure = found[:len(weights)], found[len(weights):2 * len(weights)]
    wanted = np.where((sure > 0) & (sure >= least_share * present.sum()), weights, 0.0)
    if not wanted.sum():
        return F.lit(max(1.0, float(least_rate))), present * max(1.0, least_rate), wanted
    wanted = wanted / wanted.sum()
    known = np.flatnonzero(wanted)
    overlap = np.zeros((len(weights), len(weights)))
    for (d, e), x in zip(pairs, found[2 * len(weights):]):
        overlap[d, e] = overlap[e, d] = x
    overlap = overlap[np.ix_(known, known)]
    scale = np.linalg.inv(overlap + 1e-9 * np.trace(overlap) * np.eye(len(known)))

    may_grow = total is None and least_rate > 0
    if total is None:
        total = 1.02 * least_rate * (present[known] / wanted[known]).max() if least_rate else present.sum()
    taken: list[tuple[np.ndarray, float]] = []
    best, pace, tries, last = (np.inf, 0, present, wanted * total), 1.0, 0, np.inf
    for _ in range(steps):
        rated = measured.select("tokens", "member", _rate(taken, least_rate, len(weights)).alias("rate"))
        now = np.array(rated.agg(*(F.sum(F.col("rate") * tokens * m) for m in member)).first(), dtype=float)
        if may_grow and tries >= 30:
            total, tries, pace, last = 1.25 * total, 0, 1.0, np.inf
        gap = np.where(wanted > 0, wanted * total - now, 0.0)
        missed = np.abs(gap).max() / total
        if missed < best[0]:
            best = missed, len(taken), now, wanted * total
        if missed <= tolerance:
            break
        if missed > last:  # the momentum has carried the rates too far
            pace = 1.0
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        pull = np.zeros(len(weights))
        pull[known] = scale @ gap[known]
        taken.append((pull, (pace - 1) / following))
        pace, last, tries = following, missed, tries + 1
    _, count, now, target = best
    return _rate(taken[:count], least_rate, len(weights)), now, target


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], domain_col: str = "lang", least_rate: float = 1.0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: row_key, doc_id, tokens, member (domain probabilities), rate and copies.

    ``copies`` is the rate as a whole number: its fraction is the share of
    rows, chosen by a hash of the row, that get one copy more.  With the
    default ``least_rate`` of 1 no document is lost.  Null, empty and blank texts have no tokens and do
    not influence the fit; repeated rows get equal results; an empty table gives no rows.
    A warning names the domains that are absent or miss their share by over 1% of the mix.
    """
    domains = list(weights)
    model = fit_domains(docs, labelled, domains, domain_col, id_col=id_col, text_col=text_col)
    measured = saved(docs.select(
        row_key(F.col(id_col), F.col(text_col)).alias("row_key"), F.col(id_col).alias("doc_id"),
        word_count(F.col(text_col)).alias("tokens"), memberships(model, F.col(text_col)).alias("member")), "memberships")
    rate, totals, targets = fit_rates(measured, [weights[d] for d in domains], least_rate)
    missed = [f"{d}: {have:.0f} tokens for a target of {want:.0f}" for d, have, want in zip(domains, totals, targets)
              if (weights[d] > 0 and want == 0) or (want > 0 and abs(have - want) > 0.01 * targets.sum())]
    if missed and totals.sum() > 0:
        warnings.warn(f"The mix misses its weights ({'; '.join(missed)})", stacklevel=2)
    chance = F.pmod(F.xxhash64("row_key", F.lit("copy")), F.lit(1 << 40)) / float(1 << 40)
    return (measured.withColumn("rate", rate)
            .withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")))


def mixed(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], domain_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it: at least once, all columns unchanged."""
    copies = (mixing_rates(docs, labelled, weights, domain_col, 1.0, id_col, text_col).where("copies <> 1").select("row_key", "copies").distinct())
    copies = hint_small(saved(copies, "copies"), 1_000_000)
    keyed = docs.select(F.struct("*").alias("doc"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"))
    times = F.coalesce("copies", F.lit(1))
    return keyed.join(copies, "row_key", "left").select("doc", F.explode(F.array_repeat(F.lit(True), times))).select("doc.*")
