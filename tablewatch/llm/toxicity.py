"""Tags toxic words with a linear-chain conditional random field and scores documents by them.

Labels mark whole documents. A greedy cover finds the few words and word beginnings that set toxic training
documents apart from clean ones; they label the tokens from which the field learns its weights for words, word
beginnings and transitions. Forward-backward marginals over every whole text give the offending stretches and,
calibrated on the training documents, a score."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.frames import give_back_memory

RESULT = "struct<score: double, spans: array<struct<start: int, end: int>>>"
_CORE = re.compile(r"[^\W\d_].*[^\W\d_]|[^\W\d_]")


def word_features(word: str) -> list[str]:
    """A word without the marks around it, in lower case, and its first four and five letters."""
    core = _CORE.search(word)
    if not core:
        return []
    core = core[0].lower()
    return ["=" + core] + [core[:n] for n in (4, 5) if len(core) > n]


class Words:
    """The white-space separated words of a text column: distinct ones, and each text's stretch of codes."""

    def __init__(self, texts: pa.Array):
        pieces = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        lengths = np.asarray(pc.list_value_length(pieces), dtype=np.int64)
        coded = pieces.flatten().dictionary_encode()
        self.vocabulary = coded.dictionary.to_pylist()  # "" stands where white space opens or closes a text
        self.codes = np.asarray(coded.indices, dtype=np.int64)
        self.lengths = lengths
        self.starts = np.cumsum(lengths) - lengths


@dataclass
class Field:
    """Two states, clean and toxic. ``moves`` are the transition factors; ``moves[0, 0]`` is 1."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    calibration: tuple[float, float]

    def odds(self, vocabulary: list[str]) -> np.ndarray:
        """How much likelier each word is toxic than clean, by its own features."""
        get = self.weights.get
        return np.exp([self.bias + sum([get(f, 0.0) for f in word_features(w)]) for w in vocabulary])

    def score(self, most: np.ndarray) -> np.ndarray:
        low, slope = self.calibration
        return 1 / (1 + np.exp(-(low + slope * most)))


def forward_backward(odds: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                     moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per token, toxic over clean of the forward and of the backward messages. All texts take a step together."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    ahead, back = odds.copy(), np.ones(len(odds))
    active = [int(n) for n in np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0)), side="left")]
    before = odds[starts[:active[0]]] if active else None
    for step, n in enumerate(active, 1):
        at = starts[:n] + step
        before = odds[at] * (moves[0, 1] + before[:n] * moves[1, 1]) / (moves[0, 0] + before[:n] * moves[1, 0])
        ahead[at] = before
    ends = starts + lengths - 1
    after = np.ones(active[0]) if active else None
    for step, n in enumerate(active, 1):
        at = ends[:n] - step
        after = after[:n] * odds[at + 1]
        after = (moves[1, 0] + after * moves[1, 1]) / (moves[0, 0] + after * moves[0, 1])
        back[at] = after
    return ahead, back


def feature_documents(texts: pa.Array, index: dict[str, int], grow: bool) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature of every feature that a text holds, once each. New features enter ``index`` if it may grow."""
    docs, found = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for low in range(0, len(texts), 500):
        words = Words(texts.slice(low, 500))
        own = [[index.setdefault(f, len(index)) if grow else index.get(f, -1) for f in word_features(w)]
               for w in words.vocabulary]
        counts = np.array([len(f) for f in own], dtype=np.int64)
        flat = np.array([f for features in own for f in features], dtype=np.int64)
        firsts = np.cumsum(counts) - counts
        seen = np.unique(np.repeat(np.arange(len(words.lengths)), words.lengths) * len(own) + words.codes)
        doc, word = np.divmod(seen, max(1, len(own)))
        n = counts[word]
        feature = flat[np.arange(n.sum()) + np.repeat(firsts[word] - (np.cumsum(n) - n), n)]
        pairs = np.unique((np.repeat(doc, n) << 40) + feature + 1)
        pairs = pairs[pairs & ((1 << 40) - 1) > 0]
        docs.append((pairs >> 40) + low)
        found.append((pairs & ((1 << 40) - 1)) - 1)
    return np.concatenate(docs), np.concatenate(found)


def telling_features(toxic: pa.Array, clean: pa.Array, least: int = 5, ratio: float = 30.0) -> set[str]:
    """Features that occur in toxic texts at least ``ratio`` times as often as in clean ones, taken greedily until
    another would explain fewer than ``least`` toxic texts that hold none of those before."""
    index: dict[str, int] = {}
    doc, feature = feature_documents(toxic, index, grow=True)
    within = np.bincount(feature, minlength=len(index))
    names = [name for name, i in index.items() if within[i] >= least]
    old = np.array([index[name] for name in names], dtype=np.int64)
    new = np.full(len(index), -1)
    new[old] = np.arange(len(old))
    doc, feature = doc[new[feature] >= 0], new[feature][new[feature] >= 0]
    without = np.bincount(feature_documents(clean, {name: i for i, name in enumerate(names)}, grow=False)[1],
                          minlength=len(names))
    # 1 for features that clean texts never hold, 0 and less for those that are too common there.
    purity = 1 - ratio * (without + 0.5) / max(1, len(clean)) / (within[old] / max(1, len(toxic)))
    doc, feature = doc[purity[feature] > 0], feature[purity[feature] > 0]
    chosen: set[str] = set()
    while len(feature):
        gains = np.bincount(feature, minlength=len(names))
        best = int((gains * purity).argmax())
        if gains[best] < least:
            break
        chosen.add(names[best])
        left = ~np.isin(doc, doc[feature == best])
        doc, feature = doc[left], feature[left]
    return chosen


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 80, window: int = 48, windows: int = 8_000) -> Field | None:
    """Fits a field to labelled texts; None if no word sets the toxic ones apart."""
    bad, good = (texts.filter(pa.array(mask)) for mask in (toxic, ~toxic))
    chosen = telling_features(bad, good)
    if not chosen:
        return None
    texts = pa.concat_arrays([bad, good.slice(0, len(bad))])
    toxic = np.arange(len(texts)) < len(bad)
    words = Words(texts)
    index: dict[str, int] = {}
    features = [[index.setdefault(f, len(index)) for f in word_features(w)] for w in words.vocabulary]
    marked = np.array([not chosen.isdisjoint(word_features(w)) for w in words.vocabulary], dtype=bool)
    # Texts are cut into windows. Those with a marked token are kept first, then those with a word that shares a
    # feature with one, from which the field learns what is not toxic, and as many of the others as fit.
    shared = {f for own, mark in zip(features, marked) if mark for f in own}
    like = np.array([not shared.isdisjoint(own) for own in features], dtype=bool)
    counts = -(-words.lengths // window)
    doc = np.repeat(np.arange(len(counts)), counts)
    shift = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * window
    starts, lengths = words.starts[doc] + shift, np.minimum(window, words.lengths[doc] - shift)
    use = np.maximum.reduceat((marked.astype(int) + like)[words.codes], starts)  # windows are never empty
    pick = np.random.default_rng(7).permutation(len(starts))
    pick = pick[np.argsort(-use[pick], kind="stable")][:windows]
    starts, lengths = starts[pick], lengths[pick]
    at = np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    codes = words.codes[at]
    truth = marked[codes]
    starts = np.cumsum(lengths) - lengths
    inner = np.ones(len(codes), dtype=bool)
    inner[starts] = False
    inner = np.flatnonzero(inner)
    # Three features a word at most; the last column is a dummy that pads.
    table = np.full((len(features), 3), len(index))
    for row, own in zip(table, features):
        row[:len(own)] = own
    used, codes = np.unique(codes, return_inverse=True)
    table = table[used]
    weights = np.zeros(len(index) + 2)  # features, dummy, bias
    weights[-1] = -3.0
    moves = np.zeros((2, 2))
    pairs = np.bincount(2 * truth[inner - 1] + truth[inner], minlength=4).reshape(2, 2)
    speed_w, speed_m = np.zeros_like(weights), np.zeros((2, 2))
    for _ in range(steps):  # adaptive gradient ascent on the likelihood of the marked tokens
        odds = np.exp(weights[table].sum(axis=1) + weights[-1])[codes]
        factors = np.exp(moves)
        ahead, back = forward_backward(odds, starts, lengths, factors)
        both = ahead * back
        error = np.bincount(codes, weights=truth - both / (1 + both), minlength=len(table))
        gradient = np.bincount(table.ravel(), weights=np.repeat(error, 3), minlength=len(weights))
        gradient[-1] = error.sum()
        gradient[:-2] -= 0.05 * weights[:-2]
        gradient[-2] = 0
        left, right = ahead[inner - 1], odds[inner] * back[inner]
        joint = np.stack([np.ones(len(inner)), right, left, left * right]) * factors.reshape(4, 1)
        shift = pairs - (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2) - 0.05 * moves
        shift[0, 0] = 0
        speed_w += gradient ** 2
        speed_m += shift ** 2
        weights += 0.5 * gradient / np.sqrt(speed_w + 1e-9)
        moves += 0.2 * shift / np.sqrt(speed_m + 1e-9)
    kept = {f: float(weights[i]) for f, i in index.items() if abs(weights[i]) > 0.05}
    field = Field(kept, float(weights[-1]), np.exp(moves), (0.0, 1.0))
    most = largest_marginals(field, words)[0]
    low, slope = 0.0, 1.0
    for _ in range(50):  # Newton steps of a logistic regression on the largest marginal of each text
        p = 1 / (1 + np.exp(-(low + slope * most)))
        spread = p * (1 - p) + 1e-9
        x = np.stack([np.ones(len(most)), most])
        change = np.linalg.solve((x * spread) @ x.T + 0.01 * np.eye(2), x @ (toxic - p) - 0.01 * np.array([low, slope]))
        low, slope = low + float(change[0]), slope + float(change[1])
    field.calibration = (low, slope)
    return field


def largest_marginals(field: Field, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The largest toxic marginal of each text (0 without words), and the marginals of all words."""
    full = words.lengths > 0
    odds = field.odds(words.vocabulary)[words.codes]
    ahead, back = forward_backward(odds, words.starts[full], words.lengths[full], field.moves)
    marginals = ahead * back / (1 + ahead * back)
    most = np.zeros(len(words.lengths))
    if full.any():
        most[full] = np.maximum.reduceat(marginals, words.starts[full])
    return most, marginals


def _spans(text: str, toxic: np.ndarray) -> list[dict]:
    """Neighbouring toxic words as stretches of code points; ``toxic`` has the places among the pieces."""
    spans: list[dict] = []
    places, last = set(toxic.tolist()), -2
    pieces = re.finditer(r"[^\t-\r ]+", text)
    for i, piece in enumerate(pieces, int(text[:1] in {*"\t\n\x0b\x0c\r "})):
        if i in places:
            if last == i - 1:
                spans[-1]["end"] = piece.end()
            else:
                spans.append({"start": piece.start(), "end": piece.end()})
            last = i
    return spans


def training_sample(docs: DataFrame, labels: DataFrame, learn: Column, most_toxic: int,
                    most_clean: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of up to ``most_toxic`` toxic and ``most_clean`` clean documents for which ``learn`` is true,
    chosen by a hash of ``doc_id``."""
    known = (labels.where(learn & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
              for c, n in ((0, most_clean), (1, most_toxic))]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # two numbers for each of the chosen documents
    rows = (docs.select("doc_id", "text").join(sample, "doc_id").where(F.col("text").isNotNull())
            .select("text", "toxic").orderBy(F.xxhash64("text"), "toxic").toArrow())
    return rows.column("text").combine_chunks(), np.asarray(rows.column("toxic")).astype(bool)


def toxicity(text: Column | str, docs: DataFrame, labels: DataFrame, learn: Column, most_toxic: int = 2000,
             most_clean: int = 8000) -> Column:
    """``score`` (0 to 1) and the offending ``spans`` (code points) of a text.

    Learns from ``labels`` (``doc_id``, ``toxic``) of ``docs`` for which ``learn`` is true: at most ``most_toxic``
    toxic and ``most_clean`` clean ones. Null and empty texts get the score of a text without toxic words. If the
    labels tell nothing apart, every score is 0."""
    field = train(*training_sample(docs, labels, learn, most_toxic, most_clean))
    give_back_memory()

    @F.arrow_udf(RESULT)
    def tag(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("score", pa.float64()),
                          ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        rows = []
        for low in range(0, len(texts), 2048):
            part = texts.slice(low, 2048)
            if field is None:
                rows += [{"score": 0.0, "spans": []}] * len(part)
                continue
            words = Words(part)
            most, marginals = largest_marginals(field, words)
            for i, (score, top) in enumerate(zip(field.score(most).tolist(), most.tolist())):
                own = marginals[words.starts[i]:words.starts[i] + words.lengths[i]]
                rows.append({"score": score,
                             "spans": _spans(part[i].as_py(), np.flatnonzero(own >= 0.5)) if top >= 0.5 else []})
        return pa.array(rows, kind)

    return tag(text)
