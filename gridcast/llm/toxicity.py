"""Toxicity scores by weak supervision.

Many simple voters, each a word of a lexicon or a word-beginning pattern, are mined from one
half of the labelled documents. On the other half a generative label model estimates how often
each voter fires on toxic and on clean documents and which voters fire together, and turns the
votes into posterior labels; a linear classifier is trained on those and scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import materialise

#: Labelled documents the classifier is fitted on at most, those with the smallest id hashes.
FIT_DOCUMENTS = 20_000
VOTERS, MIN_TOXIC_DOCUMENTS = 400, 3
PATTERN_LENGTHS = (4, 5, 6)
REMEMBERED_WORDS = 1 << 18
ROUNDS = 10
#: Correlation within the classes from which two voters count as dependent.
DEPENDENT = 0.3
#: Log odds in favour of toxic texts that a voter must show.
CLEAR_ODDS = 1.0
#: Share of given labels taken to be right at most.
LABEL_TRUST = 0.97

words_of = re.compile(r"\w+").findall


def voter_names(word: str) -> list[str]:
    """The voters a word can fire: itself, and its beginnings written with a star."""
    return [word, *(f"{word[:n]}*" for n in PATTERN_LENGTHS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Linear classifier over voters: ``weights`` by voter name, and the score's ``bias``."""

    weights: dict[str, float]
    bias: float


def _count_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            names = {name for word in set(words_of((text.as_py() or "").lower())) for name in voter_names(word)}
            counts[toxic].update(names)
    found = [name for name, n in counts[1].items()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(found, pa.string()), pa.array([counts[1][n] for n in found], pa.int64()), pa.array([counts[0][n] for n in found], pa.int64())], names=["voter", "toxic", "clean"]
    )


class _Fired(dict):
    """Voters fired by a word, remembered."""

    def __init__(self, index: dict[str, int]):
        super().__init__()
        self.index = index

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        fired = self[word] = tuple(self.index[name] for name in voter_names(word) if name in self.index)
        return fired

    def of(self, text: str | None) -> list[int]:
        return sorted(set().union(*map(self.__getitem__, set(words_of((text or "").lower())))))


def _votes(voters: list[str], frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    fired = _Fired({name: i for i, name in enumerate(voters)})
    for frame in frames:
        yield pd.DataFrame({"toxic": frame["toxic"], "votes": [fired.of(text) for text in frame["text"]]})


def posterior_labels(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Probability that each document is toxic, from its votes (documents x voters, 0 or 1).

    A voter that does not fire abstains; that none fires is a vote of its own, and so is the
    given label, which can be wrong too. Starts from the given labels and re-estimates, in turn, each voter's firing rates per class and the
    posteriors. Voters that fire together more often than the classes explain share their
    weight, so copies of one signal do not count several times.
    """
    votes = np.column_stack([votes, votes.sum(axis=1) == 0, labels == 1, labels == 0]).astype(np.float64)
    posterior = labels.astype(np.float64)
    for _ in range(ROUNDS):
        rates, share = [], []
        spread = np.zeros((votes.shape[1], votes.shape[1]))
        for weight in (1 - posterior, posterior):
            total = weight.sum()
            rate = (weight @ votes + 0.5) / (total + 1)
            rate[-2:] = np.clip(rate[-2:], 1 - LABEL_TRUST, LABEL_TRUST)
            centred = (votes - rate) * np.sqrt(weight)[:, None]
            spread += centred.T @ centred
            rates.append(rate)
            share.append((total + 1) / (len(votes) + 2))
        scale = np.sqrt(np.diag(spread)) + 1e-12
        together = spread / np.outer(scale, scale)
        together[together < DEPENDENT] = 0
        np.fill_diagonal(together, 1)
        weight = 1 / together.sum(axis=1)
        fires = weight * np.log(rates[1] / rates[0])
        logit = np.log(share[1] / share[0]) + votes @ fires
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def fit_linear(votes: np.ndarray, target: np.ndarray, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on soft labels, by Newton steps; the bias is not penalised."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    ridge = np.diag([penalty] * votes.shape[1] + [1e-6])
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (target - p) - ridge @ beta)
        beta += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return beta[:-1], float(beta[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on at most ``FIT_DOCUMENTS`` documents labelled 0 or 1; other labels are ignored.

    Without a toxic example no voter exists and every text gets the share of toxic labels.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64(id_col), "toxic").limit(FIT_DOCUMENTS)
    sample = materialise(docs.select(id_col, F.col(text_col).alias("text")).join(chosen.hint("broadcast"), id_col).select("text", "toxic"), "labelled_texts")
    # Equal texts stay in one half, so voters are judged on texts they were not mined from.
    first_half = F.xxhash64("text") % 2 == 0
    counts = sample.groupBy().agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    clean = counts["n"] - counts["toxic"]
    bias = float(np.log((counts["toxic"] + 1) / (clean + 1)))

    names = sample.where(first_half).mapInArrow(_count_names, "voter string, toxic long, clean long").groupBy("voter").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    lift = F.log((F.col("toxic") + 0.5) / (counts["toxic"] / 2 + 1)) - F.log((F.col("clean") + 0.5) / (clean / 2 + 1))
    best = names.where(F.col("toxic") >= MIN_TOXIC_DOCUMENTS).withColumn("gain", lift * F.sqrt("toxic")).where(lift > 1)
    voters = [r["voter"] for r in best.orderBy(F.desc("gain"), "voter").limit(VOTERS).collect()]

    fired = sorted(sample.where(~first_half).mapInPandas(partial(_votes, voters), "toxic int, votes array<int>").collect())
    votes = np.zeros((len(fired), len(voters)))
    for i, row in enumerate(fired):
        votes[i, row["votes"]] = 1
    toxic = np.array([r["toxic"] for r in fired], dtype=np.int64)
    hits = np.stack([votes[toxic == 0].sum(axis=0), votes[toxic == 1].sum(axis=0)])
    # Kept are voters that favour toxic texts beyond doubt, at the lower end of a 90 % interval.
    odds = np.log((hits[1] + 0.5) / (toxic.sum() + 1)) - np.log((hits[0] + 0.5) / ((toxic == 0).sum() + 1))
    useful = odds - 1.64 * np.sqrt(1 / (hits[1] + 0.5) + 1 / (hits[0] + 0.5)) > CLEAR_ODDS
    if not useful.any():
        return ToxicityModel({}, bias)
    voters, votes = [v for v, ok in zip(voters, useful) if ok], votes[:, useful]
    weights, bias = fit_linear(votes, posterior_labels(votes, toxic))
    return ToxicityModel(dict(zip(voters, weights.tolist())), bias)


def _scored(model: ToxicityModel, text_col: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    fired = _Fired({name: i for i, name in enumerate(model.weights)})
    weights = np.array([*model.weights.values(), 0.0])
    for batch in batches:
        logits = np.array([weights[fired.of(text.as_py())].sum() for text in batch.column(text_col)], dtype=np.float64) + model.bias
        yield batch, 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _scores(model: ToxicityModel, text_col: str, names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, scores in _scored(model, text_col, batches):
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=names)


def _below(model: ToxicityModel, text_col: str, threshold: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, scores in _scored(model, text_col, batches):
        yield batch.filter(pa.array(scores < threshold))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher is more likely toxic) of every row's whole text.

    Null and empty texts fire no voter and get the score of such texts. Null and repeated ids
    are scored like any other; other columns are ignored.
    """
    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(partial(_scores, model, text_col, [id_col, "score"]), f"`{id_col}` {key}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows, all columns, whose score is below ``threshold``. Columns may have any name."""
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    text = f"c{docs.columns.index(text_col)}"
    return numbered.mapInArrow(partial(_below, model, text, threshold), numbered.schema).toDF(*docs.columns)
