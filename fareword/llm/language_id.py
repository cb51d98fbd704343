"""Language identification for web pages, using their text, markup and URL.

By Bayes' rule, a language's posterior probability is proportional to the product of:

- the likelihood of the visible text under a byte 4-gram model;
- the likelihood of the language declared in the markup, based on how often declarations agree with
  the text across the corpus;
- a URL prior. It starts from the corpus language distribution, boosts the language of the
  country-code TLD, and is then updated with other pages from the same TLD, domain and host. Each
  level is smoothed towards its parent, so a host with few pages stays close to its domain's prior.

The text likelihood dominates for long texts; short and empty ones rely on the markup and URL.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareword.llm.common.documents import text_or_empty
from fareword.llm.common.examples import sample_examples
from fareword.llm.common.tasks import Columns, map_texts
from fareword.llm.common.workspace import Materializer, workspace
from fareword.llm.kernels.ragged import Ragged
from fareword.operators.joins import lookup_join
from fareword.operators.partitioning import ensure_parallelism
from fareword.sources.scratch import stage

UNDETERMINED = "und"

# Country-code TLDs in which each language is predominant.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

# Prior odds multiplier for the predominant language of a country-code TLD.
_COUNTRY_ODDS = 20.0

# Smoothing weight of the parent level's prior, as a pseudo-count of pages.
_SMOOTHING_PAGES = 5.0

_GRAM_BYTES, _BUCKET_BITS = 4, 17
_UNSEEN_NGRAM_FRACTION = 0.05

# Matches hidden and navigation elements, comments, tags and character references.
_HTML_BOILERPLATE_PATTERN = (
    r"(?is)<(?:(script|style|noscript|template|nav|aside|footer)(?=[\s>]).*?(?:</\1\s*>|\z)"
    r"|!--.*?(?:-->|\z)|[a-z/!?][^<>]*+>)|&#?\w++;"
)
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_TLD_PATTERN = r"\.([a-z][a-z0-9-]*)$"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*))$"
)

_ASCII_NON_LETTERS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of n-gram hash buckets, with a row for each of the sorted ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit(docs: DataFrame, examples_per_language: int = 1000) -> LanguageModel:
    """Train a model on at most ``examples_per_language`` full texts for each ``lang`` in ``docs``.

    Rows with a null ID, language or text are ignored. If there are no examples, the model's only
    language is ``und``.
    """
    labels_df = docs.select("doc_id", F.lower("lang").alias("label"))
    examples = sample_examples(docs, labels_df, examples_per_language).texts
    partial_counts = map_texts(
        examples.withColumn("text", F.make_valid_utf8("text")),
        _count_ngrams,
        "label string, bucket int, n long",
    )
    counts = (
        partial_counts.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(pc.unique(counts["label"]).to_pylist()) or [UNDETERMINED]
    count_matrix = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
    language_idx = pc.index_in(counts["label"], pa.array(languages)).to_numpy()
    count_matrix[language_idx, counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    # Smooth uniformly so that an n-gram unseen in training is equally likely in every language.
    discounted_probs = (
        (1 - _UNSEEN_NGRAM_FRACTION)
        * count_matrix
        / np.maximum(count_matrix.sum(axis=1, keepdims=True), 1)
    )
    return LanguageModel(
        tuple(languages),
        np.log(discounted_probs + _UNSEEN_NGRAM_FRACTION / count_matrix.shape[1]),
    )


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the most likely model language for each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``language``, its posterior probability as ``confidence``, and the
    prediction from each signal: ``text_language``, ``declared_language`` and ``prior_language``.

    Missing signals are skipped: a null or empty page falls back to the URL prior, and a null or
    malformed URL uses the corpus language distribution as its prior. Pages are never truncated.
    Ties are broken alphabetically. Duplicate rows are all counted, null IDs are passed through,
    and other columns are ignored. Empty input produces an empty result.
    """
    languages = F.lit(list(model.languages))

    def argmax_language(weights_col: str) -> Column:
        position = F.array_position(F.col(weights_col), F.array_max(weights_col)).cast(
            "int"
        )
        return F.element_at(languages, position)

    with workspace(pages.sparkSession, "languages") as materialize:
        features_df = materialize(_extract_page_features(pages, model))
        with_text_df = features_df.where(F.col("votes").isNotNull())
        agreement = F.try_element_at(
            F.map_from_arrays(languages, "votes"), F.col("declared")
        )
        # Smooth with a prior that four out of five declarations are correct.
        declaration_accuracy = (F.coalesce(F.sum(agreement), F.lit(0)) + 4) / (
            F.count(agreement) + 5
        )
        corpus_stats = with_text_df.agg(
            _sum_votes("votes", model).alias("votes"),
            declaration_accuracy.alias("trust"),
        ).first()

        def declaration_likelihood(language: Column) -> Column:
            error_prob = (1 - corpus_stats.trust) / max(len(model.languages) - 1, 1)
            return F.when(language == F.col("declared"), corpus_stats.trust).otherwise(
                error_prob
            )

        def log_joint(language: Column, language_idx: Column) -> Column:
            metadata_prob = F.col("prior")[language_idx] * declaration_likelihood(
                language
            )
            return F.col("log_likelihoods")[language_idx] + F.log(metadata_prob)

        posterior_df = (
            _with_url_prior(features_df, corpus_stats.votes, model, materialize)
            .withColumn("log_joint", F.transform(languages, log_joint))
            .withColumn("posterior", _softmax(F.col("log_joint")))
        )
        return stage(
            posterior_df.select(
                "page_id",
                argmax_language("posterior").alias("language"),
                F.array_max("posterior").alias("confidence"),
                argmax_language("votes").alias("text_language"),
                F.col("declared").alias("declared_language"),
                argmax_language("prior").alias("prior_language"),
            )
        )


def _extract_page_features(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract the text, markup and URL features of each page.

    ``votes`` holds the text-only language probabilities, or null if the page has no text.
    """
    broadcast_log_probs = pages.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        ngrams = _hash_ngram_buckets(batch["text"])
        has_text = ngrams.lengths > 0
        sums = np.zeros((len(batch), len(broadcast_log_probs.value)))
        for language_idx, log_probs in enumerate(broadcast_log_probs.value):
            ngram_log_probs = log_probs.take(ngrams.values)
            sums[has_text, language_idx] = np.add.reduceat(
                ngram_log_probs, ngrams.offsets[:-1][has_text]
            )
        # N-grams overlap, so divide by their length to count each byte only once.
        log_likelihoods = Ragged(
            sums.ravel() / _GRAM_BYTES, np.arange(len(batch) + 1) * sums.shape[1]
        )
        return [
            batch["page_id"],
            batch["host"],
            batch["declared"],
            has_text,
            log_likelihoods.to_lists(),
        ]

    def extract_or_null(text: Column, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))

    html = F.make_valid_utf8(text_or_empty("html"))
    host = F.col("host")
    parsed_df = ensure_parallelism(
        pages.select("page_id", "url", "html"), "page_id"
    ).select(
        F.col("page_id").cast("long"),
        F.rtrim(extract_or_null(F.lower("url"), _HOST_PATTERN), F.lit(".")).alias(
            "host"
        ),
        F.lower(
            F.coalesce(
                *(
                    extract_or_null(html, pattern)
                    for pattern in _LANGUAGE_DECLARATION_PATTERNS
                )
            )
        ).alias("declared"),
        F.regexp_replace(html, _HTML_BOILERPLATE_PATTERN, " ").alias("text"),
    )
    schema = """page_id long, host string, declared string, has_text boolean,
        log_likelihoods array<double>"""
    return map_texts(parsed_df, score_batch, schema).withColumns(
        {
            "suffix": extract_or_null(host, _TLD_PATTERN),
            "domain": extract_or_null(host, _DOMAIN_PATTERN),
            "votes": F.when(F.col("has_text"), _softmax(F.col("log_likelihoods"))),
        }
    )


def _with_url_prior(
    features_df: DataFrame,
    corpus_votes: list[float],
    model: LanguageModel,
    materialize: Materializer,
) -> DataFrame:
    """Add a leave-one-out URL ``prior`` column, which excludes each page's own ``votes``."""
    levels = ["suffix", "domain", "host"]
    host_votes_df = materialize(
        features_df.groupBy(levels).agg(_sum_votes("votes", model).alias("host_votes"))
    )
    lookup_df = host_votes_df
    for level in ("suffix", "domain"):
        level_votes_df = host_votes_df.groupBy(level).agg(
            _sum_votes("host_votes", model).alias(f"{level}_votes")
        )
        lookup_df = lookup_join(lookup_df, materialize(level_votes_df), [level], "left")
    pages = lookup_join(
        features_df, materialize(lookup_df.drop("suffix", "domain")), ["host"], "left"
    )

    def base_weight(language: str, votes: float) -> Column:
        matches_tld = F.col("suffix").isin(COUNTRY_SUFFIXES.get(language, "").split())
        return (votes + 1) * F.when(matches_tld, _COUNTRY_ODDS).otherwise(1.0)

    zeros = F.array_repeat(F.lit(0.0), len(model.languages))
    prior = _normalize(F.array(*map(base_weight, model.languages, corpus_votes)))
    for level in levels:
        other_votes = F.zip_with(
            F.coalesce(f"{level}_votes", zeros),
            F.coalesce("votes", zeros),
            lambda total, page_vote: F.greatest(total - page_vote, F.lit(0.0)),
        )
        prior = _normalize(
            F.zip_with(other_votes, prior, lambda n, p: n + _SMOOTHING_PAGES * p)
        )
    return pages.withColumn("prior", prior)


def _sum_votes(votes_col: str, model: LanguageModel) -> Column:
    sums = (F.sum(F.col(votes_col)[i]) for i in range(len(model.languages)))
    return F.array(*(F.coalesce(total, F.lit(0.0)) for total in sums))


def _normalize(weights: Column) -> Column:
    """Scale ``weights`` to sum to 1, binding them in a lambda so they are evaluated only once."""

    def divide_by_sum(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda total: F.transform(values, lambda x: x / total),
        )

    return F.transform(F.array(weights), divide_by_sum)[0]


def _softmax(logits: Column) -> Column:
    max_logits = F.array_repeat(F.array_max(logits), F.size(logits))
    return _normalize(F.zip_with(logits, max_logits, lambda x, x_max: F.exp(x - x_max)))


def _hash_ngram_buckets(texts: pa.Array) -> Ragged:
    """Hash byte n-grams into buckets, after lowercasing and delimiting words with single spaces."""
    space_padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast("string")), "", " "
    )
    data = Ragged.of_bytes(space_padded)
    cleaned = np.frombuffer(
        data.values.tobytes().translate(_ASCII_NON_LETTERS_TO_SPACE), np.uint8
    )
    keep_mask = (cleaned != 32) | (np.roll(cleaned, 1) != 32)
    keep_mask[data.offsets[:-1]] = True
    normalized = Ragged(cleaned, data.offsets).where(keep_mask)

    padded = np.pad(normalized.values, (0, _GRAM_BYTES))
    ngrams = np.ndarray(len(normalized.values), "<u4", padded, strides=1)
    buckets = ngrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
    is_complete = np.ones(len(buckets), bool)
    for bytes_left in range(1, _GRAM_BYTES):
        is_complete[
            np.maximum(normalized.offsets[1:] - bytes_left, normalized.offsets[:-1])
        ] = False
    return Ragged(buckets.astype(np.intp), normalized.offsets).where(is_complete)


def _count_ngrams(examples: pa.RecordBatch) -> Columns:
    ngrams = _hash_ngram_buckets(examples["text"])
    labels = examples["label"].dictionary_encode()
    label_idx = np.repeat(labels.indices.to_numpy().astype(np.int64), ngrams.lengths)
    keys, counts = np.unique(
        label_idx << _BUCKET_BITS | ngrams.values, return_counts=True
    )
    return [
        labels.dictionary.take(keys >> _BUCKET_BITS),
        keys % (1 << _BUCKET_BITS),
        counts,
    ]
