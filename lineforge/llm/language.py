"""Language identification that weighs the text against what is declared and known of its host."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineforge.llm.batches import portions
from lineforge.operators.joins import join_measured, materialize, materialize_measured

# Letter trigrams are counted in this many buckets.
BUCKETS = 1 << 15
# Language codes of two letters (ISO 639-1), and longer ones that web pages use.
CODES = frozenset(
    "aa ab ae af ak am an ar as av ay az ba be bg bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de "
    "dv dz ee el en eo es et eu fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia "
    "id ie ig ii ik io is it iu ja jv ka kg ki kj kk kl km kn ko kr ks ku kv kw ky la lb lg li ln lo "
    "lt lu lv mg mh mi mk ml mn mr ms mt my na nb nd ne ng nl nn no nr nv ny oc oj om or os pa pi pl "
    "ps pt qu rm rn ro ru rw sa sc sd se sg si sk sl sm sn so sq sr ss st su sv sw ta te tg th ti tk "
    "tl tn to tr ts tt tw ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu "
    "ceb ckb fil haw hmn yue".split()
)
# Trigrams of all rows that are added to those of each language, so that a language of which
# little is known differs from the others only where there is evidence.
PRIOR_TRIGRAMS = 1_000.0
# The text counts as much as this many independent trigrams, however long it is.
TEXT_STRENGTH = 40
# Rows that a site's or host's parent counts for when their own languages are estimated.
PRIOR_ROWS = 5.0

_MARKUP = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;")
_OTHER = re.compile(r"[\W\d_]+")


def trigrams(text: str | None) -> np.ndarray:
    """Buckets of the letter trigrams of a text without markup, words padded by spaces."""
    plain = _OTHER.sub(" ", _MARKUP.sub(" ", text or "")).strip().lower()
    if not plain:
        return np.empty(0, np.int64)
    c = np.frombuffer(f" {plain} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return ((c[:-2] * 31 + c[1:-1]) * 1_009 + c[2:]) * 2_654_435_761 % (1 << 40) % BUCKETS


@dataclass(frozen=True)
class TrigramModel:
    """Log-likelihood of every trigram bucket in every language."""

    languages: list[str]
    log_likelihood: np.ndarray

    def evidence(self, text: str | None) -> list[float] | None:
        """Log-likelihoods of a text by language, or None for a text without letters."""
        found = trigrams(text)
        if not len(found):
            return None
        mean = self.log_likelihood[:, found].mean(axis=1) * min(len(found), TEXT_STRENGTH)
        return (mean - mean.max()).tolist()


def declared_language(declared: Column) -> Column:
    """The primary subtag of a language tag in lower case: ``en`` for ``en-GB``."""
    return F.nullif(F.regexp_extract(F.lower(declared), r"^\s*([a-z]{2,3})(?![a-z])", 1), F.lit(""))


def fit_trigrams(rows: DataFrame) -> TrigramModel:
    """Count trigrams over all rows (``text``, ``declared``) by declared language.

    Every language of ``CODES`` that a row declares is known, however rare it is. Wrong
    declarations blur the counts a little but do not decide them. One row for each language
    reaches the driver.
    """
    declared = rows.where(F.col("declared").isin(*CODES))
    languages = sorted(r["declared"] for r in declared.select("declared").distinct().collect())
    number = {language: i for i, language in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in portions(batches):
            for text, language in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = np.bincount(trigrams(text), minlength=BUCKETS)
                i = number[language]
                total[i] = total[i] + found if i in total else found
        for i, found in total.items():
            at = np.nonzero(found)[0]
            columns = [np.full(len(at), i), at, found[at]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in columns], ["language", "bucket", "n"]
            )

    found = declared.select("text", "declared").mapInArrow(count, "language bigint, bucket bigint, n bigint")
    found = found.groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    packed = found.groupBy("language").agg(F.collect_list("bucket").alias("at"), F.collect_list("n").alias("n"))
    counts = np.zeros((len(languages), BUCKETS))
    for i, at, n in zip(*(packed.toArrow()[c] for c in ("language", "at", "n")), strict=True):
        counts[i.as_py(), at.values.to_numpy()] = n.values.to_numpy()
    overall = counts.sum(axis=0) + 0.5
    counts += PRIOR_TRIGRAMS * overall / overall.sum()
    return TrigramModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def _shares(counts: Column, parent: Column, rows: float) -> Column:
    """Counts by language as shares, with ``rows`` more rows spread as the parent's shares."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x) + rows
    return F.zip_with(counts, parent, lambda n, p: (n + p * rows) / total)


def identify_language(
    rows: DataFrame,
    key: str,
    text: Column,
    declared: Column,
    host: Column,
    suffix: Column,
) -> DataFrame:
    """``(key, language, confidence, text_language)`` for every row.

    Bayesian fusion of four kinds of evidence: the letter trigrams of the text, the declared
    language, the suffix of the address, and the host. How far declarations, suffixes and
    hosts can be trusted is counted over all rows against the language the text alone
    suggests. A host's languages are smoothed towards those of its site (the last two parts of
    its name), and these towards those of all rows.

    Null evidence says nothing. A text without letters is judged by the rest; where there is
    no evidence at all, or no known language, ``language`` is null and ``confidence`` 0.
    Rows keep their number, also if the key is null or repeated.
    """
    name = F.lower(host)
    site = F.regexp_extract(name, r"([^.]+\.[^.]+)$", 1)
    evidence = rows.select(
        F.col(key).alias("key"),
        text.alias("text"),
        declared_language(declared).alias("declared"),
        name.alias("host"),
        F.when(site != "", site).otherwise(name).alias("site"),
        F.lower(suffix).alias("suffix"),
    )
    model = fit_trigrams(evidence)
    languages = model.languages

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = [model.evidence(t) for t in batch["text"].to_pylist()]
            columns = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(found, pa.list_(pa.float64()))],
                [*columns, "by_text"],
            )

    kind = dict(evidence.dtypes)["key"]
    if not languages:
        return evidence.select(
            F.col("key").alias(key),
            F.lit(None).cast("string").alias("language"),
            F.lit(0.0).alias("confidence"),
            F.lit(None).cast("string").alias("text_language"),
        )
    weighed = materialize(
        evidence.mapInArrow(
            weigh,
            f"key {kind}, declared string, host string, site string, suffix string, by_text array<double>",
        )
    )
    best = F.array_position("by_text", F.array_max("by_text")).cast("int")
    weighed = weighed.withColumn("best", best)
    counts = F.array(
        *(F.count_if(F.col("best") == i + 1).cast("double") for i in range(len(languages)))
    )
    total = weighed.agg(counts.alias("n")).first()["n"]
    overall = F.array(*(F.lit((n + 1) / (sum(total) + len(total))) for n in total))

    def counted(column: str) -> DataFrame:
        return weighed.where(F.col(column).isNotNull()).groupBy(column).agg(counts.alias("n"))

    sites = counted("site").select("site", _shares(F.col("n"), overall, PRIOR_ROWS).alias("of_site"))
    hosts = weighed.where("host is not null").groupBy("host", "site").agg(counts.alias("n"))
    hosts = hosts.join(sites, "site").select(
        F.col("host"), _shares(F.col("n"), F.col("of_site"), PRIOR_ROWS).alias("by_host")
    )
    # Against the share of each language in all rows, shares say how much a value speaks for it.
    tables = {"host": hosts}
    for column in ("declared", "suffix"):
        shares = _shares(F.col("n"), overall, PRIOR_ROWS)
        ratio = F.zip_with(shares, overall, lambda s, p: s / p)
        tables[column] = counted(column).select(column, ratio.alias(f"by_{column}"))
    for column, table in tables.items():
        table, _, size = materialize_measured(table)
        # Arrays count as one value in the measured size.
        weighed = join_measured(weighed, table, size * (2 + len(languages)), column, "left")
    score = F.coalesce("by_text", F.array_repeat(F.lit(0.0), len(languages)))
    for part in (F.coalesce("by_host", overall), F.col("by_declared"), F.col("by_suffix")):
        known = F.coalesce(part, F.array_repeat(F.lit(1.0), len(languages)))
        score = F.zip_with(score, known, lambda s, p: s + F.log(p))
    weighed = weighed.withColumn("score", score).withColumn("top", F.array_max("score"))
    mass = F.aggregate("score", F.lit(0.0), lambda a, s: a + F.exp(s - F.col("top")))
    names = F.array(*map(F.lit, languages))
    chosen = F.element_at(names, F.array_position("score", F.col("top")).cast("int"))
    some = F.coalesce(
        F.col("by_text").isNotNull() | F.col("by_declared").isNotNull()
        | F.col("by_suffix").isNotNull() | F.col("by_host").isNotNull(),
        F.lit(False),
    )
    return weighed.select(
        F.col("key").alias(key),
        F.when(some, chosen).alias("language"),
        F.when(some, 1 / mass).otherwise(0.0).alias("confidence"),
        F.element_at(names, F.col("best")).alias("text_language"),
    )
