"""Which language is a text in? Text, declarations and neighbours are weighed together.

The likelihood of the text under each language's letter sequences is combined, by Bayes'
rule, with the language that the document declares, the suffix of its address, and what else
its host publishes. How far a declaration can be trusted, and what hosts publish, is counted
over all documents; a host with few documents falls back on its address suffix, and that on
the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.samples import labelled_sample
from clickflow.llm.tables import written
from clickflow.llm.words import mixed, text_slices

BUCKETS = 1 << 14
#: Letter sequences of a text overlap, so the text's evidence counts as that of so many at most.
TEXT_WEIGHT = 60.0
#: Documents that a host or suffix needs for its own counts to weigh as much as the next level's.
HOST_WEIGHT = 20.0
UNKNOWN = "und"
#: The text's language is none of the model's.
OTHER = "other"
#: How far, in log likelihood per letter sequence, a text may lie below the median labelled text of
#: its best language. The second figure, over the root of the number of sequences, allows for chance in short texts.
FAR_BELOW, CHANCE = 3.5, 6.0


def _fold() -> np.ndarray:
    """Bytes with A-Z as a-z, and everything in ASCII that is no letter as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] = table[97:123]
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return table


_FOLD = _fold()
_LETTER = _FOLD != 32


def letter_sequences(data: np.ndarray) -> np.ndarray:
    """A bucket for the three bytes at each place; the last two places are padded with spaces."""
    folded = np.append(_FOLD[data], np.uint8([32, 32])).astype(np.uint64)
    return (mixed(folded[:-2] << np.uint64(16) | folded[1:-1] << np.uint64(8) | folded[2:]) % np.uint64(BUCKETS)).astype(np.int32)


@dataclass
class LanguageModel:
    """Log likelihood of each bucket of letter sequences in each language: 64 kB a language; and that of its median text, per sequence."""

    languages: list[str]
    tables: np.ndarray
    usual: np.ndarray

    def evidence(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of each text (rows) in each language (columns), at most `TEXT_WEIGHT` sequences' worth; zeros without letters.

        Also whether the text is in none of these languages.
        """
        letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
        counts = letters[bounds[1:]] - letters[bounds[:-1]]
        buckets = letter_sequences(data)
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        filled = np.flatnonzero(np.diff(bounds) > 0)
        for i, table in enumerate(self.tables):
            if len(filled):
                out[filled, i] = np.add.reduceat(table[buckets], bounds[:-1][filled]) / np.diff(bounds)[filled]
        if not self.languages:
            return out, np.zeros(len(out), dtype=bool)
        best = out.argmax(axis=1)
        own = np.where(_LETTER[data], self.tables[np.repeat(best, np.diff(bounds)), buckets], 0)
        sums = np.concatenate(([0.0], np.cumsum(own, dtype=np.float64)))
        some = np.maximum(counts, 1)
        other = (counts > 0) & ((sums[bounds[1:]] - sums[bounds[:-1]]) / some < self.usual[best] - FAR_BELOW - CHANCE / np.sqrt(some))
        return out * np.minimum(counts, TEXT_WEIGHT)[:, None], other


def fit_languages(docs: DataFrame, language: str = "lang", per_language: int = 500) -> LanguageModel:
    """Learn letter sequences from at most `per_language` documents of each language named in a column.

    Wrongly labelled documents do little harm while they are few.
    """
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, list[np.ndarray]] = {}
    for row in labelled_sample(docs, docs.select("doc_id", F.lower(F.trim(language)).alias("lang")).where("lang <> ''"), "lang", per_language):
        data = np.frombuffer(row["text"].encode(), dtype=np.uint8)
        if len(data):
            own = np.bincount(letter_sequences(data), minlength=BUCKETS)
            counts[row["lang"]] = counts.get(row["lang"], 0) + own / own.sum()
            texts.setdefault(row["lang"], []).append(data)
    languages = sorted(counts)
    shares = np.array([(counts[x] / counts[x].sum() + 1e-2 / BUCKETS) / (1 + 1e-2) for x in languages]).reshape(-1, BUCKETS)
    usual = np.array([np.median([_without_itself(data, counts[x], len(texts[x])) for data in texts[x]]) for x in languages])
    return LanguageModel(languages, np.log(shares).astype(np.float32), usual)


def _without_itself(data: np.ndarray, counts: np.ndarray, texts: int) -> float:
    """Log likelihood per letter sequence of a labelled text, by the other texts of its language."""
    buckets = letter_sequences(data)
    own = np.bincount(buckets, minlength=BUCKETS) / len(buckets)
    seen = buckets[_LETTER[data]] if _LETTER[data].any() else buckets
    return float(np.log((np.maximum(counts - own, 0)[seen] / max(1, texts - 1) + 1e-2 / BUCKETS) / (1 + 1e-2)).mean())


def page_texts(pages: DataFrame) -> DataFrame:
    """Web pages as documents: visible text, the language their markup declares, and host and suffix of their address."""
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1))
    return pages.select(
        F.col("page_id").alias("doc_id"),
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&#?\w+;", " ").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1).alias("declared"),
        host.alias("host"),
        F.regexp_extract(host, r"\.([a-z]+)$", 1).alias("suffix"),
    )


def text_evidence(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents without their text, with the `evidence` of it for each language of the model, and whether it is in an `other` one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(4)):
                own, other = shared.value.evidence(data, bounds)
                ends = np.arange(0, own.size + 1, own.shape[1], dtype=np.int32) if own.shape[1] else np.zeros(len(own) + 1, np.int32)
                yield pa.RecordBatch.from_arrays([*(c.slice(first, len(own)) for c in batch.columns[:4]), pa.ListArray.from_arrays(ends, own.ravel()), pa.array(other)], ["doc_id", "declared", "host", "suffix", "evidence", "other"])

    clean = [F.coalesce(F.lower(F.trim(F.col(c).cast("string"))), F.lit("")).alias(c) for c in ("declared", "host", "suffix")]
    return docs.select(F.col("doc_id").cast("long"), *clean, "text").mapInArrow(weigh, "doc_id long, declared string, host string, suffix string, evidence array<double>, other boolean")


def shares(evidence: Column) -> Column:
    """Log weights as probabilities."""
    powers = F.transform(evidence, lambda x: F.exp(x - F.array_max(evidence)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def identify_languages(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """Language of every document of (`doc_id`, `text`, `declared`, `host`, `suffix`).

    Returns `doc_id`, `language`, its `probability`, `text_language` (by the text alone) and
    `accepted`: whether the probability is `least` or more. A document whose text is null,
    empty or without letters has the language 'und' and is not accepted. Nor is one whose letter
    sequences are far less likely than those of labelled texts: it has the language 'other', with
    probability 0, whatever it declares. Missing declarations,
    hosts and suffixes count as values of their own. Rows that repeat an id are told one by one, and
    where two languages are equally likely, the first by name is taken.
    """
    names = model.languages
    if not names:
        return docs.select(F.col("doc_id").cast("long"), F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"), F.lit(UNKNOWN).alias("text_language"), F.lit(False).alias("accepted"))
    weighed = written(text_evidence(docs, model), "language-evidence")
    known = weighed.withColumn("own", F.when(~F.col("other") & F.exists("evidence", lambda x: x != 0), shares(F.col("evidence"))))
    sums = [F.coalesce(F.sum(F.col("own")[i]), F.lit(0.0)).alias(f"n{i}") for i in range(len(names))]
    by_host = known.groupBy("suffix", "host", "declared").agg(*sums)
    total = lambda prefix: [F.sum(f"n{i}").alias(f"{prefix}{i}") for i in range(len(names))]
    everywhere = by_host.agg(*total("all")).first() or [0.0] * len(names)  # one row
    by_suffix = by_host.groupBy("suffix").agg(*total("suffix"))
    by_declared = by_host.groupBy("declared").agg(*total("declared"))
    by_host = by_host.groupBy("suffix", "host").agg(*total("host"))
    joined = known.join(by_host, ["suffix", "host"]).join(by_suffix, "suffix").join(by_declared, "declared")
    overall_sum = sum(x or 0.0 for x in everywhere)
    whole = lambda prefix: sum((F.col(f"{prefix}{i}") for i in range(len(names))), F.lit(0.0))
    weights = []
    for i in range(len(names)):
        own = F.coalesce(F.col("own")[i], F.lit(0.0))  # a document is no witness for itself
        seen = everywhere[i] or 0.0
        overall = F.lit((seen + 1) / (overall_sum + len(names)))
        suffix = (F.greatest(F.col(f"suffix{i}") - own, F.lit(0.0)) + HOST_WEIGHT * overall) / (whole("suffix") + HOST_WEIGHT)
        host = (F.greatest(F.col(f"host{i}") - own, F.lit(0.0)) + HOST_WEIGHT * suffix) / (whole("host") + HOST_WEIGHT)
        declared = (F.greatest(F.col(f"declared{i}") - own, F.lit(0.0)) + 1) / F.lit(seen + len(names))
        weights.append(F.col("evidence")[i] + F.log(host) + F.log(declared))
    fused = joined.select("doc_id", "other", "own", F.when(F.col("own").isNotNull(), shares(F.array(*weights))).alias("fused"))
    listed = F.array(*map(F.lit, names))
    best = lambda c: F.when(c.isNotNull(), F.element_at(listed, F.array_position(c, F.array_max(c)).cast("int"))).when(F.col("other"), OTHER).otherwise(UNKNOWN)
    probability = F.coalesce(F.array_max("fused"), F.lit(0.0))
    return fused.select("doc_id", best(F.col("fused")).alias("language"), probability.alias("probability"), best(F.col("own")).alias("text_language"), ((probability >= least) & ~F.col("other")).alias("accepted"))
