"""Language identification in two steps: the family first, then the language within it.

Each choice between two classes is a linear support vector machine over
counts of character triples. Families are told apart by machines for each
pair of families; machines for each pair of languages then decide within the
family that won, where languages share most of their words and endings.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.words import small
from churnlens.sources.tables import read_table

UNKNOWN = "und"

#: Languages by family, as ISO 639-1 codes; any other label is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"],
}

#: Number of counters that triples are hashed to.
WIDTH = 2048
#: About this many labelled documents of each language are learned from, or all if there are fewer.
SAMPLE = 800

#: ASCII letters and all bytes of other characters stay; digits, signs and white space become a space.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter; digits such as ``²`` or ``Ⅷ`` are none."""
    return any(map(str.isalpha, text or ""))


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), f"only {language}")


def features(text: str) -> np.ndarray:
    """Square roots of the counts of hashed byte triples of the lower-cased text, scaled to length 1."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS) + b" ", np.uint8)
    triples = data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint32) << 8 | data[2:]
    triples = triples[triples != 0x202020]
    counts = np.bincount((triples * np.uint32(2654435761)) >> 21, minlength=WIDTH)
    roots = np.sqrt(counts.astype(np.float32))
    return roots / max(float(np.linalg.norm(roots)), 1e-9)


def separate(rows: np.ndarray, positive: np.ndarray, penalty: float = 10.0, rounds: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by dual coordinate descent.

    The last weight is the bias. Rows are visited in an order that is the
    same in every run.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    signs = np.where(positive, 1.0, -1.0)
    norms = (rows * rows).sum(axis=1) + 0.5 / penalty
    alphas, weights = np.zeros(len(rows)), np.zeros(rows.shape[1])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slope = signs[i] * (rows[i] @ weights) - 1 + alphas[i] * 0.5 / penalty
            new = max(0.0, alphas[i] - slope / norms[i])
            if new != alphas[i]:
                weights += (new - alphas[i]) * signs[i] * rows[i]
                alphas[i] = new
    return weights


class LanguageModel:
    """Machines by pair of classes: families against families, languages within a family."""

    def __init__(self, languages: list[str], machines: dict[tuple[str, str], np.ndarray]):
        self.members: dict[str, list[str]] = defaultdict(list)
        for language in sorted(languages):
            self.members[family_of(language)].append(language)
        self.machines = machines

    def duel(self, rows: np.ndarray, classes: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The class that wins most duels for each row, and the certainty of its closest one."""
        wins = np.zeros((len(rows), len(classes)))
        sure = np.ones((len(rows), len(classes)))
        for a, b in combinations(range(len(classes)), 2):
            weights = self.machines[classes[a], classes[b]]
            chance = 1 / (1 + np.exp(-4 * (rows @ weights[:-1] + weights[-1])))
            wins[:, a] += (chance >= 0.5) + chance / len(classes)
            wins[:, b] += (chance < 0.5) + (1 - chance) / len(classes)
            sure[:, a] = np.minimum(sure[:, a], chance)
            sure[:, b] = np.minimum(sure[:, b], 1 - chance)
        best = wins.argmax(axis=1)
        return best, sure[np.arange(len(rows)), best]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """A language and a certainty from 0 to 1 for each text; ``und`` and 0 without letters."""
        known = [i for i, t in enumerate(texts) if has_letter(t)] if self.members else []
        languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not known:
            return languages, scores
        rows = np.stack([features(texts[i]) for i in known])
        families = sorted(self.members)
        family, sure = self.duel(rows, families)
        for f, name in enumerate(families):
            own = np.flatnonzero(family == f)
            if len(own):
                language, closer = self.duel(rows[own], self.members[name])
                for i, k, s in zip(own.tolist(), language.tolist(), np.minimum(closer, sure[own]).tolist()):
                    languages[known[i]], scores[known[i]] = self.members[name][k], s
        return languages, scores


def train_languages(labelled: DataFrame, id_col: str, text_col: str, label_col: str, sample: int = SAMPLE) -> LanguageModel:
    """Fit all machines on a sample of about ``sample`` documents of each label, chosen by hash of their id.

    Each pair of classes is one task on its sample; its weights, a few
    thousand numbers, reach the driver. Rows without a label, id or text are
    passed over.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")).dropna()
    counts = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel([], {})
    families = defaultdict(list)
    for language in counts:
        families[family_of(language)].append(language)
    tasks = [(a, b, [*families[a], *families[b]], families[a]) for a, b in combinations(sorted(families), 2)]
    tasks += [(a, b, [a, b], [a]) for own in families.values() for a, b in combinations(sorted(own), 2)]
    if not tasks:
        return LanguageModel(list(counts), {})
    sides = spark.createDataFrame(
        [(label, min(1.0, sample / counts[label]), a, b, label in first) for a, b, labels, first in tasks for label in labels],
        "label string, rate double, a string, b string, positive boolean",
    )
    chosen = rows.withColumn("spot", F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(float(1 << 53)))
    chosen = chosen.join(F.broadcast(sides.select("label", "rate").distinct()), "label").where("spot < rate")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], ["label", "features"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("features")
        data = np.frombuffer(b"".join(group["features"]), np.float32).reshape(len(group), -1)
        weights = separate(data, group["positive"].to_numpy())
        return pd.DataFrame({"a": group["a"].iloc[:1], "b": group["b"].iloc[:1], "weights": [weights.tolist()]})

    machines = (
        chosen.select("label", "text")
        .mapInArrow(read, "label string, features binary")
        .join(F.broadcast(sides), "label")
        .groupBy("a", "b")
        .applyInPandas(fit, "a string, b string, weights array<double>")
        .collect()
    )
    return LanguageModel(list(counts), {(m.a, m.b): np.array(m.weights) for m in machines})


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` as ``doc`` with ``lang_pred`` and ``score``; only the text counts.

    Null, empty and letterless texts are ``und`` with score 0, as is every
    text when the model has seen no labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != text_col] or [F.lit(0)]).alias("doc"), F.col(text_col).alias("text"))
    found = rows.select("doc", "text", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            languages, scores = shared.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("text"), pa.array(languages), pa.array(scores)],
                ["doc", "text", "lang_pred", "score"],
            )

    return found.mapInArrow(predict, found.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in four, by checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_model(docs: DataFrame) -> LanguageModel:
    return train_languages(docs.where(~held_out()), "doc_id", "text", "lang")


def known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told; a missing ``lang`` is filled in."""
    found = identify_languages(docs, document_model(docs)).where(F.col("lang_pred") != UNKNOWN)
    fields = {"text": F.col("text"), "lang": F.coalesce("doc.lang", "lang_pred")}
    return found.select(*[fields.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the three in four that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), document_model(docs))
    return found.select("doc.doc_id", held_out("doc.doc_id").alias("held_out"), "lang_pred", "score")
