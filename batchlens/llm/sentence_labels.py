"""Derive sentence-level toxicity labels from labelled documents of any length.

All sentences of a clean document are labelled clean. In a toxic document, the sentences containing
the highest-evidence words are labelled toxic. Evidence measures how strongly a word is associated
with toxic documents.

The word and stem tables are nearly as large as the data they are joined to, so broadcasting would
save little and exhaust the driver heap. Shuffle joins keep them on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.joins import shuffled_lookup
from batchlens.operators.ranking import top_k
from batchlens.sources.scratch import Snapshot, materialize

# Minimum evidence (0 to 1) to label a sentence toxic, unless it ranks first in its document.
MIN_EVIDENCE = 0.3

# Evidence is 0.5 for a run of exclusively toxic occurrences that has this probability by chance.
HALF_EVIDENCE_PROBABILITY = 2e-9

_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n"
_WORD_PATTERN = r"[\p{L}\p{M}]+"


def label_sentences(
    examples: DataFrame, max_per_doc: int, stem_lengths: Sequence[int]
) -> DataFrame:
    """Split ``(doc_id, label, text)`` documents into ``(label, text, evidence, stem)`` sentences.

    At most ``max_per_doc`` sentences per document get label 1 (toxic). Each of these includes its
    highest-evidence ``stem``: a whole word, or a word prefix with a length in ``stem_lengths``.
    """
    sentence_cols = F.posexplode(F.split("text", _SENTENCE_END_PATTERN)).alias(
        "sentence", "text"
    )
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    exploded = examples.select("doc_id", "label", sentence_cols)
    sentences = materialize(exploded.withColumn("words", words)).frame
    occurrences = sentences.drop("text").selectExpr(
        "*", "posexplode(words) AS (place, word)"
    )

    # Deduplicate occurrences by their adjacent words so duplicate texts do not inflate the counts.
    context_expr = "xxhash64(get(words, place - 1), get(words, place + 1)) AS context"
    contexts = occurrences.selectExpr("word", "label", context_expr).distinct()
    word_counts = materialize(
        contexts.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.count("*").alias("seen")
        ),
        base_rate=F.try_divide(F.sum("toxic"), F.sum("seen")),
    )
    evidence = _score_word_evidence(word_counts, stem_lengths)
    scored_words = shuffled_lookup(
        occurrences.where("label = 1").drop("words"), evidence, ["word"]
    )
    sentence_scores = scored_words.groupBy("doc_id", "sentence").agg(
        F.max("most").alias("most")
    )
    top_sentences = top_k(
        sentence_scores, ["doc_id"], [F.desc("most.evidence"), "sentence"], max_per_doc
    ).where(f"rank = 1 OR most.evidence >= {MIN_EVIDENCE}")
    toxic = sentences.where("label = 1").join(top_sentences, ["doc_id", "sentence"])
    clean = sentences.where("label = 0").select("label", "text")
    return toxic.select("label", "text", "most.evidence", "most.stem").unionByName(
        clean, True
    )


def _score_word_evidence(
    word_counts: Snapshot, stem_lengths: Sequence[int]
) -> Snapshot:
    """Return each word's highest-evidence stem and its score in the ``most`` struct.

    Evidence is the smoothed, normalised excess of a stem's toxic rate over the base rate.
    """
    base_rate = min(word_counts.metrics["base_rate"] or 0.5, 0.99)
    pseudocount = math.log(HALF_EVIDENCE_PROBABILITY, base_rate)
    prefixes = (F.substring("word", 1, length) for length in stem_lengths)
    stems = F.array_distinct(F.array(F.concat("word", F.lit(" ")), *prefixes))
    stemmed = word_counts.frame.withColumn("stem", F.explode(stems))
    excess = F.sum("toxic") - base_rate * F.sum("seen")
    stem_scores = stemmed.groupBy("stem").agg(
        (excess / (1 - base_rate) / (F.sum("seen") + pseudocount)).alias("evidence")
    )
    toxic_stems = materialize(stem_scores.where("evidence > 0"))
    scored_words = shuffled_lookup(stemmed.where("toxic > 0"), toxic_stems, ["stem"])
    best_stem = F.expr("max(struct(evidence, length(stem), stem)) AS most")
    return materialize(scored_words.groupBy("word").agg(best_stem))
