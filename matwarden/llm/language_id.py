"""Bayesian language identification that combines a text with metadata about its source.

The posterior of a language is the product of three factors:

* the likelihood of the text, from a `LanguageModel`;
* the likelihood of the language tag declared in the markup. It is estimated from the corpus, so a
  tag that templates set regardless of the page's language carries little weight;
* a prior from the host's other texts. It is smoothed hierarchically: the host towards the rest of
  its domain, the domain towards the rest of its top-level domain (TLD), and the TLD towards the
  corpus and the language of the TLD's country.

All corpus statistics are grouped sums of the text-only posteriors, called votes. Each level
excludes the one below it, so no text contributes to its own prior. The text likelihood dominates
for long texts, while the metadata resolves short or ambiguous ones.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    col,
    element_at,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    signum,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
    zip_with,
)

from matwarden.llm.expressions import url_host, sanitize_text
from matwarden.llm.language_model import (
    UNDETERMINED,
    LanguageModel,
    parse_language_code,
)
from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.sources.scratch import keeps_only_result, materialize, materialize_pass

MIN_CONFIDENCE = 0.65

# Country-code TLDs with a single dominant language, keyed by that language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# Weight of each level's prior, as a pseudo-count of texts, against the counts of the level below.
_PRIOR_STRENGTH = 5.0
# Fraction of texts for which the host or tag is uninformative. It limits how far either can
# override the text likelihood, no matter how many other texts support it.
_EXCEPTION_RATE = 0.02
_DOMAIN_PATTERN = r"[^.]*(\.(ac|co|com|edu|gov|net|org)\.[^.]{2}|\.[^.]*)?$"
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^<>]*>|&#?\w+;"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)"""
_SIGNAL_COLUMNS = ("text", "declared", "host")


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Return each ``page_id`` with its visible ``text``, ``declared`` language tag and ``host``."""
    html = sanitize_text("html")
    return pages.select(
        "page_id",
        regexp_replace(html, _MARKUP_PATTERN, " ").alias("text"),
        regexp_extract(html, _HTML_LANG_PATTERN, 1).alias("declared"),
        regexp_replace(url_host("url"), r"^.*@|\.?(:\d*)?$", "").alias("host"),
    )


def extract_document_signals(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``text``, a null ``declared``, and ``source`` as ``host``."""
    return docs.selectExpr(
        "doc_id", "text", "string(NULL) AS declared", "string(source) AS host"
    )


@keeps_only_result
def identify_languages(
    evidence: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Replace ``text``, ``declared`` and ``host`` with ``language``, ``confidence`` and ``kept``.

    ``kept`` is true if the most likely language is in ``wanted`` (by default, all of the model's
    languages) and its posterior is at least ``min_confidence``. Ties are broken alphabetically by
    language code. A text that is null, has no letters or resembles no known language is
    `UNDETERMINED` and not kept, as is every text if the model was fitted without examples. Null or
    empty tags and hosts are ignored.

    All rows are returned, including duplicates. Other columns are passed through unless their names
    collide with an output column. Empty input gives empty output.
    """
    reserved_cols = (*_SIGNAL_COLUMNS, "language", "confidence", "kept")
    packed = evidence.select(struct("*").alias("row"))
    passthrough_cols = [
        name for name in evidence.columns if name.lower() not in reserved_cols
    ]
    aliases = [f"carried_{i}" for i in range(len(passthrough_cols))]
    rows = packed.select(
        *(
            col("row")[name].alias(alias)
            for name, alias in zip(passthrough_cols, aliases)
        ),
        sanitize_text("row.text").alias("text"),
        parse_language_code("row.declared").alias("declared"),
        nullif(lower("row.host"), lit("")).alias("host"),
    )
    text_posterior = _scale(_softmax(col("evidence")), signum("letters"))
    scored = materialize(model.score(rows).withColumn("votes", text_posterior))

    vote_sum = _sum_votes("votes", model)
    vote_totals = materialize_pass(
        aggregate(scored, ["host", "declared"], votes=vote_sum)
    )
    corpus_votes = [count or 0.0 for count in vote_totals.agg(vote_sum).first()[0]]
    joined = null_safe_join(
        scored,
        materialize_pass(_compute_host_priors(vote_totals, corpus_votes, model)),
        ["host"],
    )
    joined = null_safe_join(
        joined,
        materialize_pass(_compute_tag_likelihoods(vote_totals, corpus_votes, model)),
        ["declared"],
    )

    host_prior = _posterior_mean(
        _subtract_votes("host_votes", "votes"), col("domain_prior")
    )
    prior = when(col("host").isNull(), _smoothed_proportions(corpus_votes)).otherwise(
        host_prior
    )
    floor = _EXCEPTION_RATE / len(model.classes)
    metadata_scores = zip_with(
        prior, "tag_likelihood", lambda p, q: log((p + floor) * (q + floor))
    )
    joined = joined.withColumn(
        "joint", zip_with("evidence", metadata_scores, lambda a, b: a + b)
    )
    best_index = array_position("joint", array_max("joint")).cast("int")
    has_letters = col("letters") > 0
    language = when(has_letters, element_at(lit(model.classes), best_index)).otherwise(
        UNDETERMINED
    )
    confidence = when(has_letters, array_max(_softmax(col("joint")))).otherwise(0.0)
    predictions = joined.select(
        *aliases, language.alias("language"), confidence.alias("confidence")
    )
    allowed_languages = [
        code for code in model.languages if wanted is None or code in wanted
    ]
    is_allowed = col("language").isin(allowed_languages)
    predictions = predictions.withColumn(
        "kept", is_allowed & (col("confidence") >= min_confidence)
    )
    return predictions.toDF(*passthrough_cols, "language", "confidence", "kept")


def filter_by_language(docs: DataFrame, model: LanguageModel, **settings) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that `identify_languages` keeps with ``settings``."""
    # The hash distinguishes different rows with duplicate or null ids.
    join_keys = ["doc_id", "row_hash"]
    evidence = extract_document_signals(docs).withColumn(
        "row_hash", xxhash64("text", "host")
    )
    rejected = (
        identify_languages(evidence, model, **settings)
        .filter("NOT kept")
        .select(join_keys)
    )
    rows = docs.selectExpr("struct(*)", "doc_id", "xxhash64(text, string(source))")
    rows = rows.toDF("document", *join_keys)
    return null_safe_join(
        rows, materialize(rejected.distinct()), join_keys, "left_anti"
    ).select("document.*")


def _compute_host_priors(
    vote_totals: DataFrame, corpus_votes: list[float], model: LanguageModel
) -> DataFrame:
    """Return each ``host`` with its ``host_votes`` and a ``domain_prior`` from all other hosts."""
    hosts = aggregate(
        vote_totals, ["host"], host_votes=_sum_votes("votes", model)
    ).withColumns(
        {
            "domain": regexp_extract(
                substring_index("host", ".", -3), _DOMAIN_PATTERN, 0
            ),
            "suffix": substring_index("host", ".", -1),
        }
    )
    domains = aggregate(hosts, ["domain"], domain_votes=_sum_votes("host_votes", model))
    suffixes = aggregate(
        hosts, ["suffix"], suffix_votes=_sum_votes("host_votes", model)
    )
    hierarchy = null_safe_join(
        null_safe_join(hosts, domains, ["domain"]), suffixes, ["suffix"]
    )
    is_country_language = [
        col("suffix").isin(*COUNTRY_SUFFIXES.get(c, ())) for c in model.classes
    ]
    country_votes = array(
        *(
            when(flag, 2 * _PRIOR_STRENGTH).otherwise(0.0)
            for flag in is_country_language
        )
    )
    country_prior = _posterior_mean(country_votes, _smoothed_proportions(corpus_votes))
    suffix_prior = _posterior_mean(
        _subtract_votes("suffix_votes", "domain_votes"), country_prior
    )
    domain_prior = _posterior_mean(
        _subtract_votes("domain_votes", "host_votes"), suffix_prior
    )
    return hierarchy.select("host", "host_votes", domain_prior.alias("domain_prior"))


def _compute_tag_likelihoods(
    vote_totals: DataFrame, corpus_votes: list[float], model: LanguageModel
) -> DataFrame:
    """For each ``declared`` tag, estimate the fraction of each language's tagged texts using it."""
    tags = aggregate(vote_totals, ["declared"], votes=_sum_votes("votes", model))
    tagged_votes = (
        vote_totals.filter("declared IS NOT NULL")
        .agg(_sum_votes("votes", model))
        .first()[0]
    )
    proportions = [
        (
            col("votes")[i]
            + when(col("declared") == code, _PRIOR_STRENGTH).otherwise(0.0)
        )
        / ((tagged_votes[i] or 0.0) + _PRIOR_STRENGTH)
        for i, code in enumerate(model.classes)
    ]
    likelihood = when(col("declared").isNull(), lit([1.0] * len(corpus_votes)))
    return tags.select(
        "declared", likelihood.otherwise(array(*proportions)).alias("tag_likelihood")
    )


def _sum_votes(votes_col: str, model: LanguageModel) -> Column:
    return array(*(F.sum(col(votes_col)[i]) for i in range(len(model.classes))))


def _smoothed_proportions(votes: list[float]) -> Column:
    return lit([(count + 1) / (sum(votes) + len(votes)) for count in votes])


def _subtract_votes(total_col: str, excluded_col: str) -> Column:
    return zip_with(
        total_col,
        excluded_col,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )


def _posterior_mean(votes: Column, prior: Column) -> Column:
    """Return the mean of the Dirichlet posterior."""
    return _normalize(
        zip_with(votes, prior, lambda count, prob: count + _PRIOR_STRENGTH * prob)
    )


def _softmax(logits: Column) -> Column:
    max_logits = array_repeat(array_max(logits), size(logits))
    return _normalize(
        zip_with(logits, max_logits, lambda logit, max_logit: exp(logit - max_logit))
    )


def _normalize(weights: Column) -> Column:
    return _scale(weights, 1 / F.aggregate(weights, lit(0.0), lambda acc, x: acc + x))


def _scale(values: Column, factor: Column) -> Column:
    """Multiply ``values`` by ``factor``, zipping so it is evaluated once rather than per element."""
    return zip_with(values, array_repeat(factor, size(values)), lambda x, y: x * y)
