"""Detect license notices with a positional inverted index. Documents are processed with Spark SQL functions only.

Each template is indexed by its words with the highest inverse document frequency (IDF) in the corpus. Every
occurrence of an indexed word in a document votes for the template's implied start position. Votes that agree form
an alignment, which is a match if it covers enough of the template's weight and all of its key phrases.
"""

import json
import math
import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.errors import ConfigError
from fleetloom.functions.logic import evaluate_once
from fleetloom.llm.documents import lower_ascii, text_or_empty
from fleetloom.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from fleetloom.llm.workspace import materialize_result

# Applied after ASCII lowercasing: a word is a run of digits, letters and non-ASCII characters.
LICENSE_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

_POSTINGS_SCHEMA = (
    "array<struct<word: string, phrase: string, template: int, label: string, offset: int, weight: long, "
    "template_weight: long, n_key_phrases: int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    max_rare_words: int = 8,
    offset_tolerance: int = 4,
    min_score: float = 0.6,
) -> DataFrame:
    """Detect the licenses declared in each document. Text is scanned twice and never shuffled.

    Returns ``doc_id``, ``n_words`` and:

    - ``n_base``, ``first_word``, ``last_word``: the number of base phrase matches, and the zero-based word
      positions where the first and last match start (null if there are none);
    - ``base_labels`` and ``labels``: sorted arrays of labels; ``labels`` also includes template matches;
    - ``notices``: the ``label``, ``first_word`` and ``score`` of the best alignment per label (earliest on ties);
    - ``score``: the highest notice score, or 0.

    Null or empty text has no words and no labels. Each row is scored separately, so duplicate rows get identical
    results and ids may be null. Other columns are ignored.

    Args:
        max_rare_words: Each template is indexed by the rarer half of its words, up to this limit. Together with
            the key phrases, this bounds the size of the broadcast index.
        offset_tolerance: Number of words inserted into or deleted from a notice that is always tolerated. A shift
            of twice as many words is never tolerated.
        min_score: Minimum fraction of the indexed words' IDF weight that an alignment must match.
    """
    spark = docs.sparkSession
    words = F.regexp_extract_all(
        lower_ascii(text_or_empty()), F.lit(LICENSE_WORD_PATTERN), 0
    )
    idf = _inverse_document_frequencies(
        docs,
        words,
        {word for template in templates for word in _tokenize(template.text)},
    )
    postings = [
        row
        for i, template in enumerate(templates)
        for row in _build_postings(i, template, idf, max_rare_words)
    ]
    base_phrases = {
        " ".join(_tokenize(phrase)): label for phrase, label in base_phrases.items()
    }
    phrases = {posting["phrase"] for posting in postings} | set(base_phrases)

    scanned = docs.select(
        "doc_id",
        F.inline(
            F.array(
                evaluate_once(
                    words, lambda tokens: _find_phrase_starts(tokens, phrases)
                )
            )
        ),
    )
    files = materialize_result(
        scanned.withColumn("file_no", F.monotonically_increasing_id()), "licence-words"
    )
    notices = _match_notices(spark, files, postings, offset_tolerance, min_score)

    base_matches = F.col("places")
    notice_matches = F.coalesce("notices", F.array())
    return (
        files.select(
            "file_no",
            "doc_id",
            "n_words",
            _base_phrase_positions(base_phrases).alias("places"),
        )
        .join(notices, "file_no", "left")
        .select(
            "doc_id",
            "n_words",
            F.size(base_matches).cast("long").alias("n_base"),
            F.array_min(base_matches["position"]).cast("long").alias("first_word"),
            F.array_max(base_matches["position"]).cast("long").alias("last_word"),
            F.sort_array(F.array_distinct(base_matches["label"])).alias("base_labels"),
            F.sort_array(
                F.array_union(base_matches["label"], notice_matches["label"])
            ).alias("labels"),
            notice_matches.alias("notices"),
            F.coalesce(F.array_max(notice_matches["score"]), F.lit(0.0)).alias("score"),
        )
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode())


def _inverse_document_frequencies(
    docs: DataFrame, words: Column, vocabulary: set[str]
) -> dict[str, float]:
    """Compute smoothed IDF for the vocabulary. An empty-string sentinel in every document gives the total count."""
    doc_terms = F.array_append(
        F.array_intersect(words, F.split(F.lit(" ".join(sorted(vocabulary))), " ")), ""
    )
    doc_freqs = dict(
        docs.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_postings(
    template_id: int,
    template: LicenseTemplate,
    idf: Mapping[str, float],
    max_rare_words: int,
) -> Iterator[dict]:
    """Yield an IDF-weighted posting for each rare word and a zero-weight posting for each key phrase."""
    words = _tokenize(template.text)
    offsets_by_idf = sorted(range(len(words)), key=lambda offset: -idf[words[offset]])
    rare_offsets = offsets_by_idf[: min(max_rare_words, math.ceil(len(words) / 2))]
    entries = {(offset, 1, round(1000 * idf[words[offset]])) for offset in rare_offsets}
    for phrase in map(_tokenize, template.key_phrases):
        starts = [
            offset
            for offset in range(len(words))
            if words[offset : offset + len(phrase)] == phrase
        ]
        if not phrase or not starts:
            raise ConfigError(
                f"A key phrase of {template.label} is not part of its text: {' '.join(phrase)!r}"
            )
        entries.add((starts[0], len(phrase), 0))
    for offset, length, weight in sorted(entries):
        yield {
            "word": words[offset],
            "phrase": " ".join(words[offset : offset + length]),
            "template": template_id,
            "label": template.label,
            "offset": offset,
            "weight": weight,
            "template_weight": sum(entry[2] for entry in entries),
            "n_key_phrases": len(entries) - len(rare_offsets),
        }


def _find_phrase_starts(words: Column, phrases: set[str]) -> Column:
    """Return the word count and, for each candidate phrase start, its position, word and lookahead text."""
    first_words = sorted({phrase.split(" ")[0] for phrase in phrases})
    max_phrase_words = max((phrase.count(" ") + 1 for phrase in phrases), default=1)

    def build_candidate(position: Column) -> Column:
        lookahead = F.concat_ws(
            " ", F.slice(words, position + 1, max_phrase_words), F.lit("")
        )
        return F.struct(
            position.alias("position"),
            words[position].alias("word"),
            lookahead.alias("onward"),
        )

    positions = F.array_compact(
        F.transform(
            words, lambda word, position: F.when(word.isin(first_words), position)
        )
    )
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.transform(positions, build_candidate).alias("marks"),
    )


def _base_phrase_positions(base_phrases: Mapping[str, str]) -> Column:
    def find_matches(phrase: str, label: str) -> Column:
        matches = F.filter(
            "marks", lambda candidate: candidate["onward"].startswith(f"{phrase} ")
        )
        return F.transform(
            matches, lambda match: F.struct(match["position"], F.lit(label))
        )

    matches_by_phrase = F.array(
        *[find_matches(phrase, label) for phrase, label in base_phrases.items()]
    )
    return F.flatten(
        matches_by_phrase.cast("array<array<struct<position: int, label: string>>>")
    )


def _match_notices(
    spark: SparkSession,
    files: DataFrame,
    postings: list[dict],
    offset_tolerance: int,
    min_score: float,
) -> DataFrame:
    """Intersect the postings by relative position. Each hit votes for two overlapping bands of start positions."""
    index = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(postings)), _POSTINGS_SCHEMA))
    )
    band = F.floor((F.col("position") - F.col("offset")) / offset_tolerance)
    votes = (
        files.select("file_no", F.inline("marks"))
        .join(F.broadcast(index), "word")
        .filter(F.col("onward").startswith(F.concat("phrase", F.lit(" "))))
        .withColumn("band", F.explode(F.array(band, band - 1)))
    )
    matched_postings = F.collect_set(F.struct("offset", "phrase", "weight"))
    weights = F.col("matched.weight")
    score = F.aggregate(
        weights, F.lit(0).cast("long"), lambda acc, weight: acc + weight
    ) / F.col("template_weight")
    alignments = (
        votes.groupBy(
            "file_no", "template", "label", "template_weight", "n_key_phrases", "band"
        )
        .agg(matched_postings.alias("matched"), F.min("position").alias("first_word"))
        .filter(
            F.size(F.filter(weights, lambda weight: weight == 0))
            == F.col("n_key_phrases")
        )
        .withColumn("score", score)
        .filter(F.col("score") >= min_score)
    )
    best_alignment = F.max_by(
        F.struct("label", "first_word", "score"),
        F.struct("score", -F.col("first_word")),
    )
    return (
        alignments.groupBy("file_no", "label")
        .agg(best_alignment.alias("notice"))
        .groupBy("file_no")
        .agg(F.sort_array(F.collect_list("notice")).alias("notices"))
    )
