"""Toxicity scores from a string-kernel support vector machine on words.

Two words are alike if they share subsequences of three letters; letters in
between weaken a match but do not prevent it, and marks inside a word are
skipped, so stretched and broken-up insults still match. Neighbouring words of
one or two letters also count as one word, for insults spelled with spaces. Nystroem landmarks
turn the kernel into a linear model. Labels belong to whole texts: a text is
as toxic as its worst word, and training alternates between choosing the bad
words of every toxic text and fitting the machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.llm import shared
from tripgraph.llm.words import Words, split_words

DECAY, REACH = 0.6, 5  # weight of each letter a match spans, and the most letters it may span
LANDMARKS = 300
CLEAN_WEIGHT = 0.2  # what a word's use in one clean text weighs against one in a toxic text
CLEAN_WORDS = 15_000  # words of clean texts that one fit weighs, hardest first, and as many others
SPREAD_WORDS = 40_000  # words of clean texts that training chooses those from
SCORED_WORDS = 30_000  # words whose subsequences are in memory at once
PART_BYTES = 2 << 20  # text that is scored at once
PART_TEXTS = 500  # texts of the sample that are prepared or scored at once
PART_WORDS = 8_192  # words whose features are computed at once
SAMPLE_ROWS = 4_000  # labelled texts that training reads at most, give or take chance

# Letters share 31 codes; signs that stand in for letters count as those. 0 is skipped.
_LETTER = np.zeros(256, np.int32)
_LETTER[ord("a") : ord("z") + 1] = _LETTER[ord("A") : ord("Z") + 1] = np.arange(1, 27)
for _sign, _plain in zip("013457$@", "oieastsa", strict=True):
    _LETTER[ord(_sign)] = _LETTER[ord(_plain)]
_LETTER[0x80:0xC0] = 27 + np.arange(64) % 4  # later bytes of letters outside ASCII; first bytes are skipped
_CODES = 32**3


def _subsequences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Every three-letter subsequence, by its gaps: the words it is in, its codes and its weight."""
    letters = _LETTER[words.data]
    owner = np.zeros(len(letters), np.int32)
    owner[words.starts] = 1
    owner = np.cumsum(owner, dtype=np.int32) - 1
    kept = np.flatnonzero(letters)
    letters, owner = letters[kept], owner[kept]
    for last in range(2, REACH):
        size = max(0, len(letters) - last)
        same = np.flatnonzero(owner[:size] == owner[last : last + size])
        ends = letters[same] * 1024 + letters[same + last]
        for middle in range(1, last):
            yield owner[same], ends + letters[same + middle] * 32, DECAY ** (last - 2)


def with_joined_words(texts: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Every text, followed by its runs of words of at most two letters, each run as one word."""
    words = split_words(texts)
    letters = np.append(0, np.cumsum(_LETTER[words.data] > 0))
    short = letters[words.ends] - letters[words.starts] <= 2
    rows = words.rows()
    follows = np.zeros(len(short) + 1, bool)  # whether a word goes on with the run of the one before it
    follows[1:-1] = short[1:] & short[:-1] & (rows[1:] == rows[:-1])
    inside = follows[:-1] | follows[1:]
    last = follows[:-1] & ~follows[1:]
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.starts[inside]] += 1
    edges[words.ends[inside]] -= 1
    kept = np.append(0, np.cumsum(np.where(inside, words.ends - words.starts, 0)))
    joined = np.insert(words.data[np.cumsum(edges[:-1], dtype=np.int8) > 0], kept[1:][last], ord(" "))
    bounds = (kept + np.append(0, np.cumsum(last)))[words.bounds].astype(np.int64)
    runs = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(joined))
    texts, space = texts.cast(pa.large_string()), pa.scalar(" ", pa.large_string())
    return pc.binary_join_element_wise(texts, runs, space, null_handling="replace", null_replacement="")


def distinct_words(words: Words) -> tuple[Words, np.ndarray]:
    """Every different word once, and for each of ``words`` the number of its like."""
    _, sample, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    spans = np.append(np.stack([words.starts, words.ends], axis=1).ravel(), len(words.data)).astype(np.int64)
    slices = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(spans) - 1, [None, pa.py_buffer(spans), pa.py_buffer(words.data)]
    ).take(pa.array(2 * sample))
    bounds = np.frombuffer(slices.buffers()[1], np.int64)[: len(sample) + 1]
    data = np.frombuffer(slices.buffers()[2], np.uint8)[: bounds[-1]]
    return Words(words.hashes[sample], np.array([0, len(sample)]), bounds[:-1], bounds[1:], data), number


def kernel_vectors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's subsequences, each once: the words they are in, their codes and their share of a unit vector."""
    parts = list(_subsequences(words))
    key = np.concatenate([owner.astype(np.int64) * _CODES + code for owner, code, _ in parts])
    value = np.concatenate([np.full(len(owner), weight) for owner, _, weight in parts])
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    value = np.add.reduceat(value[order], first) if len(first) else value
    owner, code = np.divmod(key[first], _CODES)
    return owner, code, value / np.sqrt(np.bincount(owner, value * value, 1))[owner]


def word_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """Kernel expansion of every word by ``weights`` per subsequence. The words stand in ``data`` one after another."""
    scores = []
    for low in range(0, len(words.starts), SCORED_WORDS):
        starts, ends = words.starts[low : low + SCORED_WORDS], words.ends[low : low + SCORED_WORDS]
        first, last = starts[0], ends[-1]
        part = Words(words.hashes[low : low + SCORED_WORDS], words.bounds, starts - first, ends - first, words.data[first:last])
        owner, code, value = kernel_vectors(part)
        scores.append(np.bincount(owner, value * weights[code], len(starts)))
    return np.concatenate(scores)


@dataclass
class ToxicityModel:
    """Weights per subsequence, and the line that turns a text's worst word into log odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def odds(self, texts: pa.Array) -> np.ndarray:
        words = split_words(with_joined_words(texts))
        worst = np.zeros(len(words.bounds) - 1)
        filled = np.diff(words.bounds) > 0
        if filled.any():
            distinct, number = distinct_words(words)
            worst[filled] = np.maximum.reduceat(word_scores(distinct, self.weights)[number], words.bounds[:-1][filled])
        return self.slope * worst + self.offset

    def score(self, documents: DataFrame) -> DataFrame:
        """``(doc_id, score, predicted)`` for every row of ``documents(doc_id, text)``.

        ``score`` is the chance from 0 to 1 that the whole text is toxic and
        ``predicted`` is 1 from 0.5 on. NULL, empty and wordless texts get the
        score of a text without any suspicious word. Other columns are ignored.
        """

        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            chance = 1 / (1 + np.exp(-np.clip(self.odds(batch.column("text")), -30, 30)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "score": pa.array(chance),
                "predicted": pa.array((chance >= 0.5).astype(np.int32)),
            })

        columns = documents.select(F.col("doc_id").cast("long"), "text")
        return shared.map_text(columns, work, "doc_id long, score double, predicted int", PART_BYTES)


def _apply(features: np.ndarray, beta: np.ndarray) -> np.ndarray:
    # In parts, because the product needs the features in double precision.
    return np.concatenate([features[low : low + PART_WORDS] @ beta for low in range(0, len(features), PART_WORDS)])


def _fit_machine(features: np.ndarray, sign: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    # Squared-hinge support vector machine by Newton steps; the last feature is the constant.
    beta = np.zeros(features.shape[1])
    for _ in range(30):
        active = np.flatnonzero(sign * _apply(features, beta) < 1)
        square, side = ridge * np.eye(len(beta)), np.zeros(len(beta))
        for low in range(0, len(active), PART_WORDS):
            part = active[low : low + PART_WORDS]
            x = features[part].astype(np.float64)
            weighed = x.T * weight[part]
            square += weighed @ x
            side += weighed @ sign[part]
        new = np.linalg.solve(square, side)
        if np.allclose(new, beta, atol=1e-9):
            break
        beta = new
    return beta


def _fit_line(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    # Logistic regression on one standardised variable; the small ridge keeps separable labels finite.
    middle, spread = worst.mean(), worst.std() + 1e-9
    x = np.stack([(worst - middle) / spread, np.ones(len(worst))], axis=1)
    line = np.zeros(2)
    for _ in range(200):
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (toxic - chance) - 0.1 * line
        line += np.clip(np.linalg.solve((x.T * (chance * (1 - chance))) @ x + 0.1 * np.eye(2), slope), -0.5, 0.5)
    return float(line[0] / spread), float(line[1] - line[0] * middle / spread)


def fit(texts: pa.Array, toxic: np.ndarray, landmarks: int = LANDMARKS, rounds: int = 4) -> ToxicityModel:
    """Fit on labelled texts. Without both labels, every text gets the share of toxic ones."""
    parts = [with_joined_words(texts.slice(low, PART_TEXTS)) for low in range(0, max(1, len(texts)), PART_TEXTS)]
    words = split_words(pa.chunked_array([chunk for part in parts for chunk in getattr(part, "chunks", [part])]), lower=True)
    del parts
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if not 0 < toxic.sum() < len(toxic) or not len(words.starts):
        return ToxicityModel(np.zeros(_CODES), 0.0, float(np.log(share / (1 - share))))
    _, sample, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    text, word = np.divmod(np.unique(words.rows() * len(sample) + word), len(sample))
    clean_in = np.bincount(word[toxic[text] == 0], minlength=len(sample))
    toxic_in = np.bincount(word[toxic[text] == 1], minlength=len(sample))

    # Go on with the words of toxic texts and an even spread of the others.
    weighed = toxic_in > 0
    others = np.flatnonzero(~weighed)
    weighed[others[:: max(1, len(others) // SPREAD_WORDS)]] = True
    number = np.cumsum(weighed) - 1
    text, word = text[weighed[word]], number[word[weighed[word]]]
    sample, clean_in, toxic_in = sample[weighed], clean_in[weighed], toxic_in[weighed]
    spans = zip(words.starts[sample].tolist(), words.ends[sample].tolist(), strict=True)
    distinct = split_words(pa.array([b" ".join(words.data[low:high].tobytes() for low, high in spans)]).cast(pa.string()))
    del words
    owner, code, value = kernel_vectors(distinct)

    # Landmarks: the words that mark toxic texts best, and as many common words of clean texts.
    gain = np.log((toxic_in + 0.1) / (clean_in + 0.1) * (toxic == 0).sum() / toxic.sum()) * toxic_in
    chosen = np.unique(np.concatenate([np.argsort(-gain)[: landmarks // 2], np.argsort(-clean_in)[: landmarks // 2]]))
    table = np.zeros((_CODES, len(chosen)))
    for column, landmark in enumerate(chosen):
        own = owner == landmark
        np.add.at(table[:, column], code[own], value[own])
    among = table.T @ table
    roots, vectors = np.linalg.eigh(among)
    solid = roots > 1e-6 * roots.max()
    whiten = vectors[:, solid] / np.sqrt(roots[solid])
    alike = table.any(axis=1)[code]
    owner, code, value = owner[alike], code[alike], value[alike]
    features = np.ones((len(sample), whiten.shape[1] + 1), np.float32)
    for low in range(0, len(sample), PART_WORDS):
        count = min(PART_WORDS, len(sample) - low)
        part = slice(*np.searchsorted(owner, [low, low + count]))
        kernel = np.zeros((count, len(chosen)), np.float32)
        for column in range(len(chosen)):
            shared_value = table[code[part], column]
            hit = np.flatnonzero(shared_value)
            kernel[:, column] = np.bincount(owner[part][hit] - low, value[part][hit] * shared_value[hit], count)
        features[low : low + count, :-1] = kernel @ whiten.astype(np.float32)
    del kernel, owner, code, value, alike

    spoken = np.flatnonzero(toxic[text] == 1)
    heads = np.flatnonzero(np.diff(text[spoken], prepend=-1))
    scores, clean = gain, np.flatnonzero(clean_in)
    for _ in range(rounds):
        # The words of a toxic text that are at least half as bad as its worst speak for it. With the worst alone, one
        # insult can drown the others. Of the clean words, the worst and an even spread are enough.
        own = scores[word[spoken]]
        worst = np.repeat(np.maximum.reduceat(own, heads), np.diff(np.append(heads, len(spoken))))
        speaks = np.bincount(word[spoken[own >= np.minimum(worst, worst / 2)]], minlength=len(sample)) * (clean_in == 0)
        if (toxic_in[speaks > 0] > 1).any():
            speaks *= toxic_in > 1  # a word of one text alone says little
        hard = clean[np.argsort(-scores[clean], kind="stable")[:CLEAN_WORDS]]
        used = np.unique(np.concatenate([np.flatnonzero(speaks), hard, clean[:: max(1, len(clean) // CLEAN_WORDS)]]))
        sign = np.where(speaks[used] > 0, 1.0, -1.0)
        weight = np.where(sign > 0, speaks[used], CLEAN_WEIGHT * np.maximum(1, clean_in[used]))
        beta = _fit_machine(features[used], sign, weight)
        scores = _apply(features, beta)
    raw = ToxicityModel(table @ (whiten @ beta[:-1]), 1.0, 0.0)
    worst = np.concatenate([raw.odds(texts.slice(low, PART_TEXTS)) for low in range(0, len(texts), PART_TEXTS)])
    return ToxicityModel(raw.weights, *_fit_line(worst, toxic))


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on a random sample of about ``sample_rows`` texts that have a ``toxic`` label of 0 or 1."""
    known = labels.filter("toxic IN (0, 1)").select("doc_id", "toxic")
    share = min(1.0, sample_rows / max(1, known.count()))
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = documents.select("doc_id", "text").join(picked, "doc_id")

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if read := [batch for batch in batches if len(batch)]:
            sample = pa.Table.from_batches(read).sort_by("doc_id")
            model = fit(sample["text"], sample["toxic"].to_numpy().astype(np.int64))
            row = {"weights": [model.weights.tobytes()], "slope": [model.slope], "offset": [model.offset]}
            yield pa.RecordBatch.from_pydict(row)

    # The sample is bounded, so one task fits it; the driver only sees the weights.
    fitted = rows.repartition(1).mapInArrow(fit_sample, "weights binary, slope double, offset double").first()
    if fitted is None:
        return ToxicityModel(np.zeros(_CODES), 0.0, 0.0)
    return ToxicityModel(np.frombuffer(bytes(fitted["weights"]), np.float64), fitted["slope"], fitted["offset"])


def held_out_scores(documents: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Score all documents with a model that has seen no label of the ``held_out`` ones.

    A document is held out when ``crc32(doc_id) % folds`` is 0.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    scored = train(documents, labels.filter(~held_out)).score(documents)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
