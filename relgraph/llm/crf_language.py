"""Language of documents from labels of their words.

A linear-chain conditional random field labels every word, so that texts that
switch between languages are told apart word by word.  A word's features are
its character sequences, those at its ends (affixes) marked as such, and the
word itself.  Transitions between labels are learned from chains that splice
passages of different languages.  Forward-backward gives each word's
probabilities, whose mean is the document's.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.tables import table, with_safe_names

BUCKETS = 1 << 16  # hashed features
CHAIN = 64  # words labelled as one chain
SAMPLE_ROWS, SAMPLE_CHARS = 500, 1500  # training documents of a language, and characters of a passage from each
UNDETERMINED = "und"
_PIECE = 1 << 20  # characters labelled at once
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _bucket(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x >> np.uint64(48)).astype(np.int64)


class Features:
    """Hashed features of the words (runs of letters) of a text."""

    def __init__(self):
        self.letter = np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)

    def words(self, text: str) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
        """Start of each word, number of words, and each feature's word and bucket."""
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        inside = self.letter[codes]
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if not len(starts):
            return starts, 0, starts, starts
        word = np.cumsum(np.concatenate([[False], inside[1:] & ~inside[:-1]])) - 1
        x = np.where(inside, codes, 0).astype(np.uint64) + np.uint64(1)
        three = (x[:-2] * _BASE + x[1:-1]) * _BASE + x[2:]
        at3 = np.flatnonzero(inside[1:-1])
        at4 = at3[inside[at3 + 2] & (at3 + 3 < len(x))]
        four = three[at4] * _BASE + x[at4 + 3]
        letters = np.flatnonzero(inside)
        powers = np.cumprod(np.full(256, _BASE))
        place = np.minimum(letters - starts[word[letters]], 255)
        whole = np.add.reduceat(x[letters] * powers[place], np.searchsorted(letters, starts))
        return (starts, len(starts), np.concatenate([word[at3 + 1], word[at4 + 1], np.arange(len(starts))]),
                np.concatenate([_bucket(three[at3]), _bucket(four + np.uint64(1)), _bucket(whole + np.uint64(2))]))


def _chains(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of texts in chains: ``(CHAIN, chains)`` word numbers and a mask."""
    starts = np.cumsum(lengths) - lengths
    counts = -(-lengths // CHAIN)
    first = np.repeat(starts, counts) + CHAIN * (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
    end = np.repeat(starts + lengths, counts)
    at = first + np.arange(CHAIN)[:, None]
    return np.minimum(at, max(lengths.sum() - 1, 0)), at < end


def forward_backward(scores: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and expected label pairs of neighbours.

    ``scores`` is ``(words, chains, labels)``, ``moves`` the log weights of
    label pairs; ``real`` marks words, which lead each chain.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    for t in range(len(local)):
        ahead[t] = local[t] * (ahead[t - 1] @ step if t else 1)
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    pairs = np.zeros_like(step)
    for t in range(len(local) - 2, -1, -1):
        next_ = local[t + 1] * behind[t + 1]
        behind[t] = np.where(real[t + 1][:, None], next_ @ step.T, 1)
        behind[t] /= behind[t].sum(axis=1, keepdims=True)
        joint = ahead[t][:, :, None] * step * next_[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True))[real[t + 1]].sum(axis=0)
    found = ahead * behind
    return found / found.sum(axis=2, keepdims=True), pairs


class WordLabeller:
    """The field: feature weights ``(labels, BUCKETS)`` and transition weights."""

    def __init__(self, labels: list[str], weights: np.ndarray, moves: np.ndarray):
        self.labels, self.weights, self.moves = labels, weights, moves

    def _scores(self, n: int, word: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(word, w[bucket], n) for w in self.weights], axis=1)

    @classmethod
    def fit(cls, texts: list[str], langs: list[str], rounds: int = 10, chains: int = 3000, seed: int = 5) -> WordLabeller:
        """Learn by stochastic gradients (AdaGrad) of the chains' log-likelihood."""
        labels, features, random = sorted(set(langs)), Features(), np.random.default_rng(seed)
        model = cls(labels, np.zeros((len(labels), BUCKETS)), np.zeros((len(labels), len(labels))))
        known: list[list] = [[] for _ in labels]  # per label: the features of each word of each text
        for text, lang in zip(texts, langs):
            _, n, word, bucket = features.words(text)
            if n:
                order = np.argsort(word, kind="stable")
                known[labels.index(lang)].append(np.split(bucket[order], np.searchsorted(word[order], np.arange(1, n))))
        usable = [i for i, k in enumerate(known) if k]
        if not usable:
            return cls([], model.weights, model.moves)
        made = []
        for _ in range(chains):  # splice passages, about 20 words each
            words, gold = [], []
            while len(words) < CHAIN:
                label = usable[random.integers(len(usable))]
                text = known[label][random.integers(len(known[label]))]
                start, length = random.integers(len(text)), random.geometric(0.05)
                words += text[start:start + length]
                gold += [label] * len(text[start:start + length])
            made.append((words[:CHAIN], gold[:CHAIN]))
        seen, seen_moves = np.full(model.weights.shape, 1e-6), np.full(model.moves.shape, 1e-6)
        for _ in range(rounds):
            random.shuffle(made)
            for at in range(0, len(made), 200):
                part = made[at:at + 200]
                words = [w for chain, _ in part for w in chain]
                gold = np.array([g for _, g in part])
                word = np.repeat(np.arange(len(words)), [len(w) for w in words])
                bucket = np.concatenate(words)
                scores = model._scores(len(words), word, bucket).reshape(len(part), CHAIN, -1).transpose(1, 0, 2)
                found, pairs = forward_backward(scores, model.moves, np.ones(scores.shape[:2], bool))
                wrong = (np.eye(len(labels))[gold] - found.transpose(1, 0, 2)).reshape(len(words), -1)
                slope = np.stack([np.bincount(bucket, wrong[word, k], BUCKETS) for k in range(len(labels))]) - 1e-2 * model.weights
                held = np.zeros_like(model.moves)
                np.add.at(held, (gold[:, :-1], gold[:, 1:]), 1)
                seen += slope ** 2
                model.weights += 0.3 * slope / np.sqrt(seen)
                seen_moves += (held - pairs) ** 2
                model.moves += 0.3 * (held - pairs) / np.sqrt(seen_moves)
        return model

    def label(self, texts: list[str], features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words in each text, and means over its words: of each label's
        probability, and of the probability of the word's likeliest label."""
        text = " ".join(texts)
        starts, n, word, bucket = features.words(text)
        ends = np.cumsum([len(t.lower()) + 1 for t in texts]) + 1
        owner = np.searchsorted(ends, starts, "right")
        lengths = np.bincount(owner, minlength=len(texts))
        if not n or not self.labels:
            return lengths, np.zeros((len(texts), len(self.labels))), np.zeros(len(texts))
        at, real = _chains(lengths)
        found = np.empty((n, len(self.labels)))
        found[at[real]] = forward_backward(self._scores(n, word, bucket)[at], self.moves, real)[0][real]
        sums = np.stack([np.bincount(owner, f, len(texts)) for f in [*found.T, found.max(axis=1)]], axis=1)
        means = sums / np.maximum(lengths, 1)[:, None]
        return lengths, means[:, :-1], means[:, -1]


def fit_on(docs: DataFrame) -> WordLabeller:
    """Fit on up to ``SAMPLE_ROWS`` different texts of each ``lang`` of ``docs``.

    They are those with the smallest hashes, with one passage of at most
    ``SAMPLE_CHARS`` characters from a hashed place in each.
    """
    draw = lambda salt, parts: F.pmod(F.xxhash64(F.lit(salt), "text"), F.lit(parts))
    labelled = docs.where("lang is not null and text is not null").select("text", "lang", draw(1, 1 << 62).alias("hash"))
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not counts:
        return WordLabeller.fit([], [])
    # Twice the share that is needed holds the smallest hashes, although counts are estimates.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 2 * SAMPLE_ROWS / max(n, 1))])
    start = draw(2, 1 << 20) / (1 << 20) * F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    rows = (labelled.where(F.col("hash") < share[F.col("lang")] * (1 << 62))
            .select("lang", "hash", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"))
            .groupBy("lang", "hash").agg(F.min("text").alias("text")).collect())
    rows.sort()
    chosen = sorted((r["text"], lang) for lang, own in groupby(rows, lambda r: r["lang"]) for r in islice(own, SAMPLE_ROWS))
    return WordLabeller.fit([text for text, _ in chosen], [lang for _, lang in chosen])


def _labelled(model: WordLabeller) -> Column:
    """``lang_pred``, ``score`` and ``certainty`` of the column ``text``, which alone goes to Python."""
    @F.pandas_udf("lang_pred string, score double, certainty double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        features = Features()
        for batch in batches:
            texts = batch.fillna("").tolist()
            ends = np.cumsum([len(t) for t in texts])
            runs = np.split(np.arange(len(texts)), np.searchsorted(ends, np.arange(_PIECE, ends[-1], _PIECE), "right")) if texts else []
            found = [model.label([texts[i] for i in run], features) for run in runs if len(run)]
            words, means, certain = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0), np.zeros((0, len(model.labels))), np.zeros(0))
            told = (words > 0) & bool(model.labels)
            best = means.argmax(axis=1) if model.labels else np.zeros(len(texts), int)
            yield pd.DataFrame({"lang_pred": [model.labels[b] if t else UNDETERMINED for b, t in zip(best, told)],
                                "score": np.where(told, means.max(axis=1, initial=0), 0.0), "certainty": certain})

    return label("text")


def label_documents(docs: DataFrame, model: WordLabeller) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``certainty`` to ``docs``, from ``text`` alone.

    ``score`` is the mean probability of ``lang_pred`` over all words, and
    ``certainty`` that of each word's own likeliest language.  A text that is
    null or has no letter gets ``und`` and 0.  Columns of these names are replaced.
    """
    rows, columns = with_safe_names(docs.drop("lang_pred", "score", "certainty"), "text")
    return rows.withColumn("_found", _labelled(model)).select(*columns, "_found.*")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of documents that models do not learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = table(spark, base_dir, "documents")
    model = fit_on(docs.where(~held_out(F.col("doc_id"))))
    found = label_documents(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_recognised(docs: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` without those that are in no language: texts without letters,
    and those whose words are labelled, each in any language, with a mean
    probability below ``least``.  If no row has a ``lang`` to learn from, only
    texts without letters go."""
    rows = docs.select(*docs.columns)
    model = fit_on(rows)
    if not model.labels:
        return rows.where(F.col("text").rlike(r"\p{L}"))
    plain, columns = with_safe_names(rows, "text")
    found = plain.withColumn("_found", _labelled(model))
    return found.where((F.col("_found.lang_pred") != UNDETERMINED) & (F.col("_found.certainty") >= least)).select(*columns)
