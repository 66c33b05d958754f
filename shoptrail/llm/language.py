"""Language of texts, by comparing ranks of frequent character n-grams.

Each language has a profile: its most frequent runs of one to three letters,
word edges included, in order of frequency.  A text has the language whose order
is nearest to its own: the sum, over the text's frequent n-grams, of how many
places each is out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.llm.common import bound_batches, pieces

OTHER = re.compile(r"[\W\d_]+")
UNKNOWN = "und"
_BITS = 21  # of a code point


@dataclass(frozen=True)
class Profiles:
    """The n-grams of all profiles in rising order, and the rank of each in every language's profile."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray  # n-grams x languages; ``size`` where a profile lacks the n-gram
    size: int


def letters(text: str | None) -> str:
    """The text in lower case with one blank for all that isn't a letter; empty if it has no letter."""
    plain = OTHER.sub(" ", (text or "").lower())
    return plain if any(map(str.isalpha, plain)) else ""


def ngrams(plain: str) -> np.ndarray:
    """Every run of one to three characters without a blank inside, packed in a whole number."""
    points = np.frombuffer(f" {plain} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    letter = points != 32
    two = points[:-1] | (points[1:] << _BITS)
    three = two[:-1] | (points[2:] << 2 * _BITS)
    return np.concatenate([points[letter], two[letter[:-1] | letter[1:]], three[letter[1:-1]]])


def ranked(plain: str, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, equal ones in order of their characters."""
    grams, counts = np.unique(ngrams(plain), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn(labelled: DataFrame, size: int = 400) -> Profiles:
    """Profiles of ``size`` n-grams from all texts of every language.

    ``labelled`` has text and lang; rows where either is null are left out, and
    so are languages whose texts have no letter.  Counts are added up in Spark;
    only the finished profiles come to the driver.
    """
    bound_batches(labelled.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "text"):
            texts: dict[str, list[str]] = {}
            for lang, text in zip(b.column("lang").to_pylist(), b.column("text").to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, parts in texts.items():
                if plain := letters(" ".join(parts)):
                    grams, counts = np.unique(ngrams(plain), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])

    counts = labelled.where("lang is not null and text is not null").select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order)).where(f"rank <= {size}").collect()
    languages, grams = sorted({r.lang for r in rows}), np.unique(np.array([r.gram for r in rows], np.int64))
    ranks = np.full((len(grams), len(languages)), size, np.int32)
    if rows:
        ranks[np.searchsorted(grams, [r.gram for r in rows]), np.searchsorted(languages, [r.lang for r in rows])] = [r.rank - 1 for r in rows]
    return Profiles(languages, grams, ranks, size)


def nearest(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language whose profile is least out of place, and how near it is: 1 for the same order, 0 for nothing shared."""
    plain = letters(text)
    if not plain or not profiles.languages:
        return UNKNOWN, 0.0
    grams = ranked(plain, profiles.size)
    at = np.minimum(np.searchsorted(profiles.grams, grams), len(profiles.grams) - 1)
    places = np.flatnonzero(profiles.grams[at] == grams)
    known = profiles.ranks[at[places]]
    out = np.where(known < profiles.size, np.abs(known - places[:, None]), profiles.size).sum(axis=0) + (len(grams) - len(places)) * profiles.size
    best = int(out.argmin())
    return profiles.languages[best], 1 - float(out[best]) / (len(grams) * profiles.size)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with lang_pred, a language of the profiles, and lang_score, from 0 to 1.

    Whole texts are read.  A text that is null or has no letter is ``und`` with
    score 0, and so is every text if no language was learned.  Equally near
    languages go to the first in code-point order.  Existing columns of these
    names are replaced.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("lang_pred", "lang_score")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "text"):
            found = [nearest(t, profiles) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=schema.names)

    return docs.mapInArrow(run, schema)
